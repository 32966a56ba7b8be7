-- uses: failure_risk_prediction
SELECT * FROM failure_risk_prediction WHERE risk_category <> 'LOW'
