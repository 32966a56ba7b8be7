SELECT table_name, key_value, key_ts, count(*) AS row_count, count(DISTINCT version) AS distinct_rows
FROM (
    SELECT 'pump_telemetry', pump_id, reading_ts, dense_rank() OVER (ORDER BY t) FROM pump_telemetry t
    UNION ALL SELECT 'asset_master', pump_id, NULL, dense_rank() OVER (ORDER BY t) FROM asset_master t
    UNION ALL SELECT 'incident_log', incident_id, NULL, dense_rank() OVER (ORDER BY t) FROM incident_log t
    UNION ALL SELECT 'fault_codes', fault_code, NULL, dense_rank() OVER (ORDER BY t) FROM fault_codes t
    UNION ALL SELECT 'fault_history', fault_history_id, NULL, dense_rank() OVER (ORDER BY t) FROM fault_history t
) AS keyed (table_name, key_value, key_ts, version)
GROUP BY table_name, key_value, key_ts
HAVING count(*) > 1 OR key_value IS NULL OR (table_name = 'pump_telemetry' AND key_ts IS NULL)
