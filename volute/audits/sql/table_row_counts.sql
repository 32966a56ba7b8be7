SELECT * FROM (VALUES
    ('PUMP_TELEMETRY', (SELECT count(*) FROM pump_telemetry)),
    ('ASSET_MASTER', (SELECT count(*) FROM asset_master)),
    ('INCIDENT_LOG', (SELECT count(*) FROM incident_log)),
    ('FAULT_CODES', (SELECT count(*) FROM fault_codes)),
    ('FAULT_HISTORY', (SELECT count(*) FROM fault_history)),
    ('MAINTENANCE_REPORTS', (SELECT count(*) FROM report_files))
) AS counts (table_name, row_count)
