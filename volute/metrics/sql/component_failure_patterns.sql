-- uses: fault_fact_rows
SELECT model, component, count(*) AS faults, count(DISTINCT pump_id) AS pumps_affected,
       count(DISTINCT pump_id) FILTER (failures > 1) AS repeat_pumps
FROM (
    SELECT *, count(DISTINCT fault_history_id) OVER (PARTITION BY pump_id, component) AS failures
    FROM fault_fact_rows
)
GROUP BY ALL
