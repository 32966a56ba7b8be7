SELECT file_name, generate_subscripts(lines, 1) AS line_number, unnest(lines) AS line
FROM (SELECT file_name, string_split(replace(content, chr(13), ''), chr(10)) AS lines FROM report_files)
