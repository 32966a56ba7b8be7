-- uses: report_terms, tagged_reports
SELECT term, file_name, count(*) AS tf, (sum(count(*)) OVER (PARTITION BY file_name))::BIGINT AS doc_length,
       pump_id, incident_id
FROM report_terms JOIN tagged_reports USING (file_name)
GROUP BY term, file_name, pump_id, incident_id
