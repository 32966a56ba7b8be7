WITH measured AS (
    SELECT pump_id, reading_ts, unnest(['vibration', 'flow_rate', 'pressure', 'chlorine']) AS sensor,
           unnest([pump_vibration_rms, flow_rate_lps, pipe_pressure_psi, chlorine_level_ppm]) AS sensor_value
    FROM pump_telemetry
    WHERE pump_id IS NOT NULL
), centred AS (
    SELECT *, median(sensor_value) OVER (PARTITION BY pump_id, sensor) AS usual_value FROM measured
), scaled AS (
    SELECT *, median(abs(sensor_value - usual_value)) OVER (PARTITION BY pump_id, sensor) AS spread FROM centred
)
SELECT * EXCLUDE (spread), 0.6745 * (sensor_value - usual_value) / spread AS score
FROM scaled
WHERE spread >= 1e-9 AND abs(round(score, 6)) > 3.5
