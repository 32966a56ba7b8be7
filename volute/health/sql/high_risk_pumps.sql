-- uses: pump_health_summary as measures, policy_labels
SELECT * EXCLUDE (failure_risk_score, risk_category, recommended_action)
FROM policy_labels
WHERE risk_factor IS NOT NULL
