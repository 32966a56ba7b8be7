-- uses: monthly_risk_history
SELECT failure_risk_score, risk_category, count(*) AS pumps, count(failed.pump_id) AS failed_pumps,
       failed_pumps / pumps AS failure_rate
FROM monthly_risk_history scored
LEFT JOIN (
    SELECT DISTINCT pump_id FROM incident_log WHERE incident_date BETWEEN '2024-11-01' AND '2024-11-30'
) failed ON failed.pump_id = scored.pump_id
WHERE month_end = '2024-10-31'
GROUP BY failure_risk_score, risk_category
