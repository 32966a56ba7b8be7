-- uses: dated_incidents
SELECT i.*, max(fault_date) AS last_fault_date,
       first(fault_code ORDER BY fault_date DESC, fault_code DESC NULLS LAST) AS last_fault_code,
       min(incident_date - fault_date)::INTEGER AS days_since_fault,
       count(*) FILTER (incident_date - fault_date <= 30) AS faults_30d
FROM dated_incidents i LEFT JOIN fault_history f ON f.pump_id = i.pump_id AND fault_date <= incident_date
GROUP BY i.incident_id, i.pump_id, i.incident_date
