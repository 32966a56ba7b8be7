-- uses: listed_pumps
SELECT pump_id, reading_ts, model, latitude, longitude, warranty_expiry_date AS warranty_expiry,
       service_age_days AS service_age, pump_vibration_rms AS vibration, flow_rate_lps AS flow_rate,
       pipe_pressure_psi AS pressure, chlorine_level_ppm AS chlorine
FROM pump_telemetry LEFT JOIN listed_pumps USING (pump_id)
WHERE pump_vibration_rms > 4.0 OR flow_rate_lps < 42.0
