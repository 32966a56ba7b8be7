-- uses: section_lines, tagged_reports
SELECT file_name, line_number::INTEGER AS line_number, pump_id, trim(line, ' ') AS recommendation
FROM section_lines JOIN tagged_reports USING (file_name)
WHERE heading = 'RECOMMENDATIONS'
  AND list_has_any(regexp_extract_all(lower(line), '[\p{L}\p{N}_]+'), ['retirement', 'retirements'])
