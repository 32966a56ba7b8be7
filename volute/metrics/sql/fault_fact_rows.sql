-- uses: listed_pumps
SELECT f.*,
       (SELECT max(description) FROM fault_codes c WHERE c.fault_code = f.fault_code) AS fault_description,
       (SELECT max(component_impact) FROM fault_codes c WHERE c.fault_code = f.fault_code) AS component,
       model, service_age_days AS service_age, 1 AS fault_count
FROM fault_history f LEFT JOIN listed_pumps USING (pump_id)
