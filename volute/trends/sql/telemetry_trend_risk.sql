-- uses: risk_per_pump
WITH recent AS (
    SELECT *, epoch_us(reading_ts - max(reading_ts) OVER ()) / 86400e6 AS day
    FROM pump_telemetry
    QUALIFY reading_ts >= max(reading_ts) OVER () - INTERVAL 30 DAYS
), slopes AS (
    SELECT pump_id, sensor,
           CASE WHEN abs(regr_slope(value, day)) < 1e-9 THEN 0 ELSE regr_slope(value, day) END AS slope
    FROM recent UNPIVOT (value FOR sensor IN (pump_vibration_rms, flow_rate_lps, pipe_pressure_psi, chlorine_level_ppm))
    GROUP BY pump_id, sensor
    HAVING count(DISTINCT reading_ts) > 1
)
SELECT pump_id,
       max(slope) FILTER (sensor = 'pump_vibration_rms') AS vibration_slope,
       max(slope) FILTER (sensor = 'flow_rate_lps') AS flow_slope,
       max(slope) FILTER (sensor = 'pipe_pressure_psi') AS pressure_slope,
       max(slope) FILTER (sensor = 'chlorine_level_ppm') AS chlorine_slope,
       (round(vibration_slope, 6) > 0 AND round(flow_slope, 6) < 0) IS TRUE AS degrading,
       failure_risk_score, risk_category
FROM risk_per_pump LEFT JOIN slopes USING (pump_id)
GROUP BY pump_id, failure_risk_score, risk_category
