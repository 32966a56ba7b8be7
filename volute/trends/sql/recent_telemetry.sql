-- uses: last_day_readings
SELECT last_day_readings.*, model, service_age_days
FROM last_day_readings JOIN asset_master USING (pump_id)
