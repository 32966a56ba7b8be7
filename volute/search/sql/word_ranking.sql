-- Every report that a request's words find and its filters admit, in order.
-- uses: request_scores
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, file_name))::INTEGER AS position,
       file_name, hit.pump_id, hit.incident_id, score
FROM request_scores hit JOIN search_requests request USING (request_id)
WHERE (request.pump_id IS NULL OR request.pump_id = hit.pump_id)
  AND (request.incident_id IS NULL OR request.incident_id = hit.incident_id)
