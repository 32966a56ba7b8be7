WITH raised AS (
    SELECT DISTINCT pump_id, fault_date, fault_code,
           fault_date + 14 <= greatest((SELECT max(incident_date) FROM incident_log),
                                       (SELECT max(fault_date) FROM fault_history)) AS finished,
           EXISTS (FROM incident_log i
                   WHERE i.pump_id = f.pump_id AND incident_date - fault_date BETWEEN 1 AND 14) AS followed
    FROM fault_history f
    WHERE pump_id IS NOT NULL AND fault_date IS NOT NULL AND fault_code IS NOT NULL
)
SELECT fault_code, count(*) AS times_raised, count(*) FILTER (NOT finished) AS times_unfinished,
       count(*) FILTER (finished AND followed) AS times_followed,
       avg(followed::INTEGER) FILTER (finished) AS incident_share,
       incident_share / (SELECT nullif(avg(followed::INTEGER), 0) FROM raised WHERE finished) AS lift
FROM raised
GROUP BY fault_code
