SELECT relationship, missing_key, count(*) AS row_count
FROM (
    SELECT 'TELEMETRY_TO_PUMP', pump_id FROM pump_telemetry ANTI JOIN asset_master USING (pump_id)
    UNION ALL SELECT 'INCIDENT_TO_PUMP', pump_id FROM incident_log ANTI JOIN asset_master USING (pump_id)
    UNION ALL SELECT 'FAULT_TO_PUMP', pump_id FROM fault_history ANTI JOIN asset_master USING (pump_id)
    UNION ALL SELECT 'FAULT_TO_CODE', fault_code FROM fault_history ANTI JOIN fault_codes USING (fault_code)
) AS unmatched (relationship, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY ALL
