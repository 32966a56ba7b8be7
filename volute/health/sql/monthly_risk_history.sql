-- uses: month_end_measures as measures, policy_labels
SELECT pump_id, month_end, avg_vibration, total_incidents, failure_risk_score, risk_category
FROM policy_labels
