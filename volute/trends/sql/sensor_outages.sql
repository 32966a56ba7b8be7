WITH pauses AS (
    SELECT pump_id, reading_ts AS silent_since,
           lead(reading_ts) OVER (PARTITION BY pump_id ORDER BY reading_ts) AS resumed_at,
           epoch_us(coalesce(resumed_at, (SELECT max(reading_ts) FROM pump_telemetry)) - silent_since) AS pause
    FROM pump_telemetry
    WHERE pump_id IS NOT NULL AND reading_ts IS NOT NULL
    QUALIFY resumed_at IS NULL OR silent_since::DATE < resumed_at::DATE
)
SELECT pump_id, silent_since, resumed_at, pause / 86400e6 AS silent_days, usual / 86400e6 AS usual_days
FROM (SELECT *, median(pause) FILTER (resumed_at IS NOT NULL) OVER (PARTITION BY pump_id) AS usual FROM pauses)
WHERE silent_days > 3 AND pause > 3 * coalesce(usual, 0)
