-- uses: body_lines, tagged_reports
WITH amounts AS (
    SELECT *, regexp_extract(line, '^[^$]*\$(\d[\d,]*(\.\d\d)?)', 1) AS written,
           try_cast(replace(written, ',', '') AS DECIMAL(18, 2)) AS amount
    FROM body_lines
    WHERE heading = 'COST-BENEFIT ANALYSIS'
)
SELECT file_name, pump_id,
       arg_min(amount, serial) FILTER (line LIKE '- Planned maintenance cost: $%') AS planned_cost,
       arg_min(amount, serial) FILTER (line LIKE '- Estimated emergency repair cost: $%') AS emergency_cost,
       (emergency_cost - planned_cost)::DECIMAL(18, 2) AS cost_avoided
FROM amounts JOIN tagged_reports USING (file_name)
GROUP BY file_name, pump_id
HAVING cost_avoided IS NOT NULL
