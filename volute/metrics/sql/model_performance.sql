-- uses: listed_pumps
SELECT model, avg(flow_rate_lps) AS avg_flow_rate, avg(pump_vibration_rms) AS avg_vibration
FROM pump_telemetry LEFT JOIN listed_pumps USING (pump_id)
GROUP BY model
