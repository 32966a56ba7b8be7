-- uses: risk_per_pump
WITH points AS (
    SELECT service_age_days AS age,
           unnest(['avg_vibration', 'avg_flow_rate', 'total_incidents']) AS measure,
           unnest([avg_vibration, avg_flow_rate, total_incidents]) AS value
    FROM risk_per_pump
)
SELECT names.measure, count(age) AS pumps,
       CASE WHEN count(DISTINCT age) > 1 AND count(DISTINCT value) > 1 THEN corr(age, value) END AS correlation
FROM (VALUES ('avg_vibration'), ('avg_flow_rate'), ('total_incidents')) AS names (measure)
LEFT JOIN points ON points.measure = names.measure AND age IS NOT NULL AND value IS NOT NULL
GROUP BY names.measure
