-- uses: section_lines
SELECT file_name, position, heading,
       trim(coalesce(string_agg(line, chr(10) ORDER BY line_number) FILTER (NOT is_heading), ''), ' ' || chr(10))
           AS body
FROM section_lines
GROUP BY ALL
