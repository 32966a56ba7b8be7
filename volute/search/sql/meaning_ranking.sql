-- Every report with a usable vector that a request's filters admit, in order.
WITH reports AS (
    SELECT file_name, embedding::DOUBLE[] AS vector FROM report_vectors
    WHERE len(embedding) = 32 AND list_count(embedding) = 32 AND (list_max(embedding) > 0 OR list_min(embedding) < 0)
), requests AS (
    SELECT request_id, pump_id, incident_id, embedding::DOUBLE[] AS vector FROM search_requests
    WHERE len(embedding) = 32 AND list_count(embedding) = 32 AND (list_max(embedding) > 0 OR list_min(embedding) < 0)
), admitted AS (
    SELECT request_id, file_name, list_cosine_similarity(requests.vector, reports.vector) AS similarity
    FROM requests JOIN reports
      ON (pump_id IS NULL OR pump_id = nullif(regexp_extract(file_name, 'PUMP_[0-9]+'), ''))
     AND (incident_id IS NULL OR incident_id = nullif(regexp_extract(file_name, 'INC_[0-9]+'), ''))
)
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY round(similarity, 6) DESC, file_name))::INTEGER AS position,
       file_name, similarity
FROM admitted
