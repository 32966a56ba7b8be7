-- uses: word_ranking, meaning_ranking
WITH fused AS (
    SELECT request_id, file_name, sum(1 / (60 + position)) AS score,
           max(word_position)::BIGINT AS word_position, max(meaning_position)::BIGINT AS meaning_position
    FROM (
        SELECT request_id, file_name, position, position AS word_position FROM word_ranking
        UNION ALL BY NAME
        SELECT request_id, file_name, position, position AS meaning_position FROM meaning_ranking
    )
    GROUP BY request_id, file_name
)
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, file_name))::INTEGER AS position,
       * EXCLUDE (request_id)
FROM fused
QUALIFY position <= 10
