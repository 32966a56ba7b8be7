-- Every term of every report, with its place in the text.
SELECT file_name, place,
       CASE WHEN word LIKE '%sses' THEN left(word, -2)
            WHEN word LIKE '%_s' AND word NOT LIKE '%ss' THEN left(word, -1)
            ELSE word END AS term
FROM (
    SELECT file_name, generate_subscripts(words, 1) AS place, lower(unnest(words)) AS word
    FROM (SELECT file_name, regexp_extract_all(content, '[\p{L}\p{N}_]+') AS words FROM report_files)
)
