-- uses: listed_pumps
SELECT model, incident_type, patient_impact, count(*) AS total_incidents
FROM incident_log LEFT JOIN listed_pumps USING (pump_id)
GROUP BY ALL
