-- uses: listed_pumps
WITH facts AS (
    SELECT * FROM pump_telemetry
    UNION ALL BY NAME SELECT pump_id, 1 AS incident FROM incident_log
    UNION ALL BY NAME SELECT pump_id, 1 AS fault FROM fault_history
    UNION ALL BY NAME SELECT pump_id, service_age_days AS age FROM listed_pumps
)
SELECT latitude, longitude, model,
       avg(pump_vibration_rms) AS avg_vibration, max(pump_vibration_rms) AS max_vibration,
       avg(flow_rate_lps) AS avg_flow_rate, min(flow_rate_lps) AS min_flow_rate,
       avg(pipe_pressure_psi) AS avg_pressure, avg(chlorine_level_ppm) AS avg_chlorine,
       count(incident) AS total_incidents, count(fault) AS total_faults, avg(age) AS avg_service_age
FROM facts LEFT JOIN listed_pumps USING (pump_id)
GROUP BY ALL
