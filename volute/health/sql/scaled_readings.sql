-- Readings in whole millionths, which add up without rounding.
SELECT pump_id, reading_ts,
       (pump_vibration_rms * 1e6)::BIGINT AS vibration, (flow_rate_lps * 1e6)::BIGINT AS flow,
       (pipe_pressure_psi * 1e6)::BIGINT AS pressure, (chlorine_level_ppm * 1e6)::BIGINT AS chlorine
FROM pump_telemetry
