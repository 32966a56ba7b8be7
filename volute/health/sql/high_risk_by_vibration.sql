-- uses: high_risk_pumps
SELECT *, rank() OVER (ORDER BY avg_vibration DESC NULLS LAST) AS vibration_rank
FROM high_risk_pumps
