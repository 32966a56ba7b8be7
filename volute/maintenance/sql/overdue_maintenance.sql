-- uses: report_fields
WITH visits AS (
    SELECT pump_id, service_date, min(next_maintenance) FILTER (next_maintenance > service_date) AS due_date,
           lead(service_date) OVER (PARTITION BY pump_id ORDER BY service_date) AS next_visit,
           coalesce(next_visit, DATE '2024-11-15') AS wait_end
    FROM report_fields
    WHERE pump_id IS NOT NULL AND service_date <= DATE '2024-11-15'
    GROUP BY pump_id, service_date
)
SELECT v.pump_id, service_date, due_date, next_visit, (wait_end - due_date)::INTEGER AS days_overdue,
       count(DISTINCT incident_id) AS incidents,
       count(DISTINCT incident_id) FILTER (patient_impact IN ('HIGH', 'CRITICAL')) AS grave_incidents
FROM visits v
LEFT JOIN incident_log i ON i.pump_id = v.pump_id AND incident_date > due_date AND incident_date <= wait_end
WHERE wait_end > due_date
GROUP BY ALL
