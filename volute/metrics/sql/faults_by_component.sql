SELECT component_impact, count(*) AS fault_count
FROM fault_history JOIN fault_codes USING (fault_code)
GROUP BY ALL
