-- The value on each report's first line with each label.
-- uses: report_lines
SELECT file_name, split_part(line, ':', 1) AS label,
       nullif(arg_min(trim(line[strpos(line, ':') + 1:], ' '), line_number), '') AS value
FROM report_lines
WHERE contains(line, ':')
GROUP BY ALL
