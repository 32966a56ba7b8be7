-- uses: risk_per_pump, report_fields
WITH latest AS (
    SELECT * FROM report_fields
    WHERE service_date <= '2024-11-15'
    QUALIFY row_number() OVER (PARTITION BY pump_id ORDER BY service_date DESC, file_name DESC) = 1
)
SELECT (row_number() OVER (ORDER BY failure_risk_score DESC, next_maintenance NULLS LAST, pump_id))::INTEGER
           AS position,
       pump_id, failure_risk_score, risk_category, recommended_action, file_name AS latest_report,
       next_maintenance, next_maintenance <= '2024-11-30' IS TRUE AS due_this_month
FROM risk_per_pump LEFT JOIN latest USING (pump_id)
WHERE risk_category <> 'LOW'
QUALIFY position <= 10
