-- uses: term_scores, first_sections
WITH hits AS (
    SELECT file_name, sum(score) AS score
    FROM term_scores
    WHERE term IN ('predictive', 'success', 'maintenance')
    GROUP BY file_name
)
SELECT (row_number() OVER (ORDER BY round(score, 6) DESC, file_name))::INTEGER AS position,
       file_name, score, executive_summary
FROM hits LEFT JOIN first_sections USING (file_name)
QUALIFY position <= 10
