-- uses: body_lines
WITH cut AS (
    SELECT *, strpos(line, ' (Part #: ') AS marker, substr(line, marker + 10) AS rest
    FROM body_lines
    WHERE heading = 'PARTS REPLACED' AND starts_with(line, '- ')
)
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY serial))::INTEGER AS position,
       line[3:marker - 1] AS description, split_part(rest, ')', 1) AS part_number
FROM cut
WHERE marker > 3 AND strpos(rest, ')') > 1
