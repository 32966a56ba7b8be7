-- uses: listed_pumps
SELECT pump_id, model, warranty_expiry_date, service_age_days
FROM listed_pumps
WHERE warranty_expiry_date < DATE '2024-11-15'
  AND pump_id IN (SELECT pump_id FROM incident_log WHERE patient_impact = 'CRITICAL')
