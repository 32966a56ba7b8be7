-- The lines of each section, its heading line included.
-- uses: report_lines
WITH marked AS (
    SELECT *, regexp_full_match(line, '[A-Z][A-Z -]+:') AS is_heading,
           regexp_matches(line, '^(Total Service Time|Next Scheduled Maintenance|Warranty Status|'
                                || 'Technician Signature|Report Filed):') AS is_footer
    FROM report_lines
), placed AS (
    SELECT *, count(*) FILTER (is_heading) OVER so_far AS position,
           last_value(CASE WHEN is_heading THEN rtrim(line, ':') WHEN is_footer THEN '' END IGNORE NULLS)
               OVER so_far AS heading
    FROM marked
    WINDOW so_far AS (PARTITION BY file_name ORDER BY line_number)
)
SELECT file_name, position::INTEGER AS position, heading, is_heading, line_number, line
FROM placed
WHERE heading <> ''
