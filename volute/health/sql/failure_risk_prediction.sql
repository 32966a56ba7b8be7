-- uses: pump_health_summary as measures, policy_labels
SELECT pump_id, model, service_age_days, avg_vibration, avg_flow_rate, total_incidents,
       failure_risk_score, risk_category, recommended_action
FROM policy_labels
