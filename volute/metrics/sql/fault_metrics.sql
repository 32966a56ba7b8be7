-- uses: fault_fact_rows
SELECT model, component, fault_description, reset_method, count(*) AS total_faults
FROM fault_fact_rows
GROUP BY ALL
