-- uses: listed_pumps, tagged_reports, report_parts
SELECT model, part_number, count(*) AS replacements, count(DISTINCT file_name) AS reports,
       count(DISTINCT pump_id) AS pumps
FROM report_parts JOIN tagged_reports USING (file_name) LEFT JOIN listed_pumps USING (pump_id)
GROUP BY ALL
