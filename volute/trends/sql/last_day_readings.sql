SELECT * FROM pump_telemetry QUALIFY reading_ts >= max(reading_ts) OVER () - INTERVAL 24 HOURS
