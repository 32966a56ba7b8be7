-- The lines of the trimmed section bodies, numbered through each report.
-- uses: report_sections
SELECT file_name, heading, line, row_number() OVER (PARTITION BY file_name ORDER BY position, place) AS serial
FROM (
    SELECT file_name, position, heading, generate_subscripts(lines, 1) AS place, unnest(lines) AS line
    FROM (SELECT *, string_split(body, chr(10)) AS lines FROM report_sections)
)
