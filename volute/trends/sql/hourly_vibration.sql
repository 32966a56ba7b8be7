SELECT pump_id, date_trunc('hour', reading_ts) AS hour_start, avg(pump_vibration_rms) AS avg_vibration
FROM pump_telemetry
GROUP BY ALL
