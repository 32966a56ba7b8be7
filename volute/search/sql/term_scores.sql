-- What each term of each report adds to the report's BM25 score.
-- uses: search_index
SELECT term, file_name, pump_id, incident_id,
       ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * doc_length * n / total)) AS score
FROM (
    SELECT *, count(*) OVER (PARTITION BY term) AS df, sum(tf) OVER () AS total,
           (SELECT count(*) FROM report_files) AS n
    FROM search_index
)
