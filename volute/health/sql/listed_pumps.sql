-- One row per listed pump, each attribute at its greatest value.
SELECT pump_id, max(model) AS model, max(latitude) AS latitude, max(longitude) AS longitude,
       max(warranty_expiry_date) AS warranty_expiry_date, max(service_age_days) AS service_age_days
FROM asset_master
WHERE pump_id IS NOT NULL
GROUP BY pump_id
