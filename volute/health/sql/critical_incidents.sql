SELECT incident_log.*, model, service_age_days
FROM incident_log JOIN asset_master USING (pump_id)
WHERE patient_impact IN ('HIGH', 'CRITICAL')
