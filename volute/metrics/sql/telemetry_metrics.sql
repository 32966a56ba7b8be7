-- uses: listed_pumps
SELECT model, reading_ts::DATE AS reading_date, count(*) AS readings,
       avg(pump_vibration_rms) AS avg_vibration, max(pump_vibration_rms) AS max_vibration,
       avg(flow_rate_lps) AS avg_flow_rate, min(flow_rate_lps) AS min_flow_rate,
       avg(pipe_pressure_psi) AS avg_pressure, avg(chlorine_level_ppm) AS avg_chlorine
FROM pump_telemetry LEFT JOIN listed_pumps USING (pump_id)
GROUP BY ALL
