-- uses: tagged_reports
SELECT DISTINCT *
FROM incident_log ANTI JOIN tagged_reports USING (incident_id)
WHERE patient_impact IN ('HIGH', 'CRITICAL')
