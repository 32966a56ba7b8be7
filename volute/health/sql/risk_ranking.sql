-- uses: failure_risk_prediction
SELECT *, rank() OVER (ORDER BY failure_risk_score DESC) AS risk_rank
FROM failure_risk_prediction
