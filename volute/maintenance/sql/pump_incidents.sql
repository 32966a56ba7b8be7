-- uses: report_fields
SELECT i.*, file_name, technician, service_date, service_type, service_hours
FROM incident_log i LEFT JOIN report_fields USING (incident_id)
WHERE i.pump_id IS NOT NULL
