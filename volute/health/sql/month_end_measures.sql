-- Each pump's measures from the history dated up to each month's end.
-- uses: listed_pumps, scaled_readings
WITH months AS (
    SELECT pump_id, service_age_days, last_day(make_date(2024, unnest(range(1, 12)), 1)) AS month_end
    FROM listed_pumps
)
SELECT m.*,
       (SELECT sum(vibration)::DOUBLE / (count(vibration) * 1e6) FROM scaled_readings r
        WHERE r.pump_id = m.pump_id AND reading_ts::DATE <= month_end) AS avg_vibration,
       NULL::DOUBLE AS avg_flow_rate,
       (SELECT count(DISTINCT incident_id) FROM incident_log i
        WHERE i.pump_id = m.pump_id AND incident_date <= month_end) AS total_incidents
FROM months m
