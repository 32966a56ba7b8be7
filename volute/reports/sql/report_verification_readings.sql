-- uses: body_lines
WITH measured AS (
    SELECT *, try_cast(found.number AS DOUBLE) AS value, lower(found.unit) AS unit
    FROM (SELECT *, regexp_extract(line, '^[^:]*: (\d+(?:\.\d+)?) (.*)', ['number', 'unit']) AS found FROM body_lines)
    WHERE heading = 'POST-SERVICE VERIFICATION'
)
SELECT file_name,
       arg_min(value, serial) FILTER (line LIKE '- Vibration%' AND unit LIKE 'mm/s%') AS vibration,
       arg_min(value, serial) FILTER (line LIKE '- Flow rate%' AND unit LIKE 'l/s%') AS flow_rate,
       arg_min(value, serial) FILTER (line LIKE '- Pressure%' AND unit LIKE 'psi%') AS pressure
FROM measured
GROUP BY file_name
