-- uses: listed_pumps
WITH spells AS (
    SELECT model, lead(incident_date) OVER (PARTITION BY pump_id ORDER BY incident_date) AS failed_on,
           (coalesce(failed_on, (SELECT max(incident_date) FROM incident_log)) - incident_date)::INTEGER AS days
    FROM (SELECT DISTINCT pump_id, incident_date FROM incident_log) LEFT JOIN listed_pumps USING (pump_id)
    WHERE pump_id IS NOT NULL AND incident_date IS NOT NULL
), steps AS (
    SELECT model, days,
           (SELECT count(*) FROM spells o WHERE o.model IS NOT DISTINCT FROM s.model AND o.days >= s.days) AS at_risk,
           count(*) AS failures
    FROM spells s
    WHERE failed_on IS NOT NULL
    GROUP BY model, days
)
SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY model ORDER BY days) AS survival FROM steps
