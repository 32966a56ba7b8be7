-- uses: tagged_reports
WITH RECURSIVE logged AS (
    SELECT DISTINCT incident_id FROM incident_log WHERE incident_id IS NOT NULL
), citations AS (
    SELECT * FROM (SELECT incident_id AS a, unnest(regexp_extract_all(content, 'INC_[0-9]+')) AS b FROM tagged_reports)
    WHERE a IN (FROM logged) AND b IN (FROM logged)
), links AS (
    SELECT a, b FROM citations UNION SELECT b, a FROM citations
), reachable AS (
    SELECT incident_id, incident_id AS other FROM logged
    UNION
    SELECT incident_id, b FROM reachable JOIN links ON a = other
)
SELECT incident_id, min(other) AS cascade_id, count(*) AS cascade_size FROM reachable GROUP BY incident_id
