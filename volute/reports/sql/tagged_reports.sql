SELECT file_name, content,
       nullif(regexp_extract(file_name, 'PUMP_[0-9]+'), '') AS pump_id,
       nullif(regexp_extract(file_name, 'INC_[0-9]+'), '') AS incident_id
FROM report_files
