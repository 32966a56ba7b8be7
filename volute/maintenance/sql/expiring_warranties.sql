-- uses: listed_pumps, risk_per_pump
SELECT pump_id, warranty_expiry_date, (warranty_expiry_date - DATE '2024-11-15')::INTEGER AS warranty_days_remaining,
       listed_pumps.model, failure_risk_score, risk_category, recommended_action
FROM listed_pumps JOIN risk_per_pump USING (pump_id)
WHERE risk_category <> 'LOW' AND warranty_days_remaining BETWEEN 0 AND 90
