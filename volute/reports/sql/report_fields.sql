-- uses: tagged_reports, report_labels
SELECT file_name, pump_id, incident_id,
       max(value) FILTER (label = 'Report ID') AS report_id,
       max(day) FILTER (label = 'Service Date') AS service_date,
       max(value) FILTER (label = 'Technician') AS technician,
       max(value) FILTER (label = 'Service Type') AS service_type,
       max(number) FILTER (label = 'Total Service Time') AS service_hours,
       max(day) FILTER (label = 'Next Scheduled Maintenance') AS next_maintenance,
       max(status) FILTER (label = 'Warranty Status') AS warranty_status,
       max(instant) FILTER (label = 'Report Filed') AS filed_at
FROM tagged_reports
LEFT JOIN (
    SELECT *,
           try_cast(regexp_extract(value, '^\d{4}-\d\d-\d\d') AS DATE) AS day,
           try_cast(regexp_extract(value, '^\d+(\.\d+)?') AS DOUBLE) AS number,
           nullif(regexp_extract(value, '^(UNDER|OUT OF) WARRANTY'), '') AS status,
           try_strptime(regexp_extract(value, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'), '%Y-%m-%d %H:%M:%S') AS instant
    FROM report_labels
) USING (file_name)
GROUP BY file_name, pump_id, incident_id
