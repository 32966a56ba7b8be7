-- uses: report_sections
SELECT file_name,
       arg_min(body, position) FILTER (heading = 'EXECUTIVE SUMMARY') AS executive_summary,
       arg_min(body, position) FILTER (heading = 'ROOT CAUSE ANALYSIS') AS root_cause,
       arg_min(body, position) FILTER (heading = 'RECOMMENDATIONS') AS recommendations
FROM report_sections
GROUP BY file_name
