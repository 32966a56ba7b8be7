-- uses: scaled_readings
WITH days AS (
    SELECT pump_id, reading_ts::DATE AS day, sum(vibration) AS total, count(*) AS readings
    FROM scaled_readings
    WHERE vibration IS NOT NULL
    GROUP BY ALL
)
SELECT d.pump_id, d.day AS reading_date, d.total / (d.readings * 1e6) AS day_vibration,
       sum(b.total) / (sum(b.readings) * 1e6) AS baseline_vibration,
       day_vibration / baseline_vibration - 1 AS rise
FROM days d JOIN days b ON b.pump_id = d.pump_id AND d.day - b.day BETWEEN 1 AND 30
GROUP BY d.pump_id, d.day, d.total, d.readings
HAVING sum(b.total) > 0 AND 100 * d.total * sum(b.readings) >= 115 * sum(b.total) * d.readings
