-- uses: report_fields, listed_pumps
SELECT file_name, pump_id, service_date, warranty_expiry_date, warranty_status AS stated_status,
       CASE WHEN service_date <= warranty_expiry_date THEN 'UNDER WARRANTY'
            WHEN service_date > warranty_expiry_date THEN 'OUT OF WARRANTY' END AS actual_status
FROM report_fields JOIN listed_pumps USING (pump_id)
WHERE stated_status <> actual_status
