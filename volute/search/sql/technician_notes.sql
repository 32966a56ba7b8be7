-- uses: term_scores, first_sections, report_fields
WITH hits AS (
    SELECT file_name, sum(score) AS score FROM term_scores WHERE term IN ('reliability', 'issue') GROUP BY file_name
)
SELECT pump_id,
       (row_number() OVER (PARTITION BY pump_id ORDER BY round(score, 6) DESC, file_name))::INTEGER AS position,
       file_name, technician, service_date, root_cause, recommendations
FROM hits JOIN report_fields USING (file_name) LEFT JOIN first_sections USING (file_name)
WHERE pump_id IS NOT NULL
QUALIFY position <= 10
