-- uses: lifetime_means
SELECT a.pump_id, a.model, a.service_age_days, a.warranty_expiry_date,
       (a.warranty_expiry_date - DATE '2024-11-15')::INTEGER AS warranty_days_remaining,
       count(DISTINCT i.incident_id) AS total_incidents,
       count(DISTINCT f.fault_history_id) AS total_faults,
       max(i.incident_date) AS last_incident_date, max(f.fault_date) AS last_fault_date,
       m.* EXCLUDE (pump_id)
FROM asset_master a
LEFT JOIN lifetime_means m USING (pump_id)
LEFT JOIN incident_log i USING (pump_id)
LEFT JOIN fault_history f USING (pump_id)
GROUP BY ALL
