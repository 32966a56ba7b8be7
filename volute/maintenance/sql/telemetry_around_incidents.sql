-- uses: dated_incidents
SELECT incident_id, pump_id, incident_date,
       count(*) FILTER (days < 0) AS readings_before, count(*) FILTER (days > 0) AS readings_after,
       avg(vibration) FILTER (days < 0) AS vibration_before, avg(vibration) FILTER (days > 0) AS vibration_after,
       avg(flow) FILTER (days < 0) AS flow_before, avg(flow) FILTER (days > 0) AS flow_after
FROM (
    SELECT i.*, reading_ts::DATE - incident_date AS days, pump_vibration_rms AS vibration, flow_rate_lps AS flow
    FROM dated_incidents i
    LEFT JOIN pump_telemetry t
      ON t.pump_id = i.pump_id AND reading_ts::DATE BETWEEN incident_date - 7 AND incident_date + 7
)
GROUP BY incident_id, pump_id, incident_date
