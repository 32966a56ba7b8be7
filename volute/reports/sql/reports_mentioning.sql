-- uses: report_terms
SELECT file_name,
       (count(*) FILTER (pair = 'bearing failure'))::INTEGER AS bearing_failure_mentions,
       (count(*) FILTER (pair = 'seal leak'))::INTEGER AS seal_leak_mentions
FROM (
    SELECT file_name, term || ' ' || lead(term) OVER (PARTITION BY file_name ORDER BY place) AS pair
    FROM report_terms
)
WHERE pair IN ('bearing failure', 'seal leak')
GROUP BY file_name
