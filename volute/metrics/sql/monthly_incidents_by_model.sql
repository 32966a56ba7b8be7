-- uses: listed_pumps
SELECT date_trunc('month', incident_date)::DATE AS month_start, model, count(*) AS total_incidents
FROM incident_log LEFT JOIN listed_pumps USING (pump_id)
GROUP BY ALL
