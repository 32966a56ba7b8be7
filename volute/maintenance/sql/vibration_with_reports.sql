-- uses: listed_pumps, lifetime_means, report_fields, report_terms
SELECT pump_id, avg_vibration, count(*) AS matching_reports, max(service_date) AS last_report_date
FROM listed_pumps JOIN lifetime_means USING (pump_id) JOIN report_fields USING (pump_id)
WHERE avg_vibration > 4.0
  AND service_date BETWEEN '2024-05-19' AND '2024-11-15'
  AND file_name IN (SELECT file_name FROM report_terms WHERE term = 'bearing')
GROUP BY ALL
