-- uses: listed_pumps, fault_fact_rows
WITH facts AS (
    SELECT * FROM pump_telemetry
    UNION ALL BY NAME SELECT pump_id, 1 AS incident FROM incident_log
    UNION ALL BY NAME SELECT pump_id, 1 AS fault FROM fault_history
    UNION ALL BY NAME SELECT pump_id, service_age_days AS age FROM listed_pumps
), answers AS (
    SELECT 'uncovered' AS request_name, model AS group_value,
           ['avg_vibration', 'max_vibration', 'avg_flow_rate', 'min_flow_rate', 'avg_pressure', 'avg_chlorine',
            'total_incidents', 'total_faults', 'avg_service_age'] AS metrics,
           [avg(pump_vibration_rms), max(pump_vibration_rms), avg(flow_rate_lps), min(flow_rate_lps),
            avg(pipe_pressure_psi), avg(chlorine_level_ppm), count(incident), count(fault), avg(age)] AS results
    FROM facts JOIN listed_pumps USING (pump_id)
    WHERE warranty_expiry_date < DATE '2024-11-15'
    GROUP BY model
    UNION ALL
    SELECT 'autumn', model, ['avg_vibration', 'min_flow_rate'], [avg(pump_vibration_rms), min(flow_rate_lps)]
    FROM pump_telemetry LEFT JOIN listed_pumps USING (pump_id)
    WHERE reading_ts >= TIMESTAMP '2024-09-01'
    GROUP BY model
    UNION ALL
    SELECT 'grave', incident_type, ['total_incidents'], [count(*)]
    FROM incident_log
    WHERE patient_impact IN ('HIGH', 'CRITICAL') AND incident_date BETWEEN DATE '2024-07-01' AND DATE '2024-09-30'
    GROUP BY incident_type
    UNION ALL
    SELECT 'bearings', reset_method, ['total_faults'], [count(*)]
    FROM fault_fact_rows
    WHERE component = 'BEARING'
    GROUP BY reset_method
)
SELECT request_name, group_value, unnest(metrics) AS metric, unnest(results)::DOUBLE AS metric_value FROM answers
