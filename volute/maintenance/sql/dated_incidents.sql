SELECT DISTINCT incident_id, pump_id, incident_date
FROM incident_log
WHERE incident_id IS NOT NULL AND pump_id IS NOT NULL AND incident_date IS NOT NULL
