-- uses: term_scores
WITH request_terms AS (
    SELECT DISTINCT request_id, regexp_replace(lower(word), '(ss)es$|([^s])s$', '\1\2') AS term
    FROM (SELECT request_id, unnest(regexp_extract_all(query_text, '[\p{L}\p{N}_]+')) AS word FROM search_requests)
)
SELECT request_id, file_name, pump_id, incident_id, sum(score) AS score
FROM request_terms JOIN term_scores USING (term)
GROUP BY ALL
