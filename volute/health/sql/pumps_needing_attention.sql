-- uses: pump_health_summary
SELECT pump_id, model, service_age_days, warranty_days_remaining, total_incidents
FROM pump_health_summary
WHERE service_age_days > 1200 OR total_incidents >= 2 OR warranty_expiry_date < DATE '2024-11-15'
