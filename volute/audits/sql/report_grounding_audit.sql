-- uses: tagged_reports, report_labels
WITH checked AS (
    SELECT r.file_name, r.pump_id, r.incident_id, stated.value AS stated_pump,
           EXISTS (FROM asset_master a WHERE a.pump_id = r.pump_id) AS listed,
           EXISTS (FROM incident_log i WHERE i.incident_id = r.incident_id) AS logged,
           EXISTS (FROM incident_log i WHERE i.incident_id = r.incident_id AND i.pump_id = r.pump_id) AS paired
    FROM tagged_reports r
    LEFT JOIN report_labels stated ON stated.file_name = r.file_name AND stated.label = 'Pump ID'
), problems AS (
    SELECT *, 'NO_PUMP' AS problem FROM checked WHERE pump_id IS NULL
    UNION ALL SELECT *, 'UNKNOWN_PUMP' FROM checked WHERE pump_id IS NOT NULL AND NOT listed
    UNION ALL SELECT *, 'UNKNOWN_INCIDENT' FROM checked WHERE incident_id IS NOT NULL AND NOT logged
    UNION ALL SELECT *, 'OTHER_PUMP' FROM checked WHERE pump_id IS NOT NULL AND logged AND NOT paired
    UNION ALL SELECT *, 'HEADER_DIFFERS' FROM checked WHERE stated_pump <> pump_id
)
SELECT file_name, problem, pump_id, incident_id FROM problems
