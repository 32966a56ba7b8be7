-- uses: listed_pumps, lifetime_means
SELECT (row_number() OVER (ORDER BY avg_vibration DESC, pump_id))::INTEGER AS position, pump_id, avg_vibration,
       (SELECT max(pump_vibration_rms) FROM pump_telemetry t WHERE t.pump_id = p.pump_id) AS max_vibration,
       service_age_days
FROM listed_pumps p JOIN lifetime_means USING (pump_id)
WHERE avg_vibration IS NOT NULL
QUALIFY position <= 10
