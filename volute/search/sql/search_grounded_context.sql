-- uses: search_filtered, risk_per_pump
SELECT hit.* EXCLUDE (score), avg_vibration, failure_risk_score, recommended_action,
       (SELECT arg_max(patient_impact, list_position(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'], patient_impact))
        FROM incident_log i WHERE i.incident_id = hit.incident_id) AS patient_impact
FROM search_filtered hit LEFT JOIN risk_per_pump USING (pump_id)
