-- uses: listed_pumps, report_fields, report_parts
WITH incidents AS (
    SELECT pump_id, min(incident_date) AS day, day - lag(day) OVER (PARTITION BY pump_id ORDER BY day) AS gap
    FROM incident_log
    WHERE incident_id IS NOT NULL
    GROUP BY pump_id, incident_id
)
SELECT p.pump_id, count(i.pump_id) AS incident_count, min(day) AS first_incident_date,
       max(day) AS last_incident_date, avg(gap) AS mean_days_between,
       (SELECT count(*) FROM report_fields r WHERE r.pump_id = p.pump_id) AS report_count,
       (SELECT coalesce(sum(r.service_hours), 0) FROM report_fields r WHERE r.pump_id = p.pump_id) AS service_hours,
       (SELECT count(*) FROM report_parts JOIN report_fields r USING (file_name)
        WHERE r.pump_id = p.pump_id) AS parts_replaced
FROM listed_pumps p LEFT JOIN incidents i ON i.pump_id = p.pump_id
GROUP BY p.pump_id
