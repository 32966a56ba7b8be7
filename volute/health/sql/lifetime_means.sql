-- uses: scaled_readings
SELECT pump_id,
       sum(vibration)::DOUBLE / (count(vibration) * 1e6) AS avg_vibration,
       sum(flow)::DOUBLE / (count(flow) * 1e6) AS avg_flow_rate,
       sum(pressure)::DOUBLE / (count(pressure) * 1e6) AS avg_pressure,
       sum(chlorine)::DOUBLE / (count(chlorine) * 1e6) AS avg_chlorine
FROM scaled_readings
WHERE pump_id IS NOT NULL
GROUP BY pump_id
