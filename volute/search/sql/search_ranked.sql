-- uses: request_scores
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, file_name))::INTEGER AS position,
       file_name, score
FROM request_scores
QUALIFY position <= 10
