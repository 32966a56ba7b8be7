-- uses: failure_risk_prediction
SELECT DISTINCT ON (pump_id) *
FROM failure_risk_prediction
WHERE pump_id IS NOT NULL
ORDER BY pump_id, service_age_days DESC NULLS LAST
