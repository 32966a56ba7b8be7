-- uses: report_fields
SELECT pump_id, entry_ts,
       CASE WHEN entry_ts IS NOT NULL
            THEN rank() OVER (PARTITION BY pump_id ORDER BY entry_ts NULLS LAST) END AS position,
       * EXCLUDE (pump_id, entry_ts)
FROM (
    SELECT 'READING' AS entry_type, * RENAME (reading_ts AS entry_ts) FROM pump_telemetry
    UNION ALL BY NAME
    SELECT 'REPORT' AS entry_type, pump_id, service_date::TIMESTAMP AS entry_ts, file_name, service_type
    FROM report_fields
)
WHERE pump_id IS NOT NULL
