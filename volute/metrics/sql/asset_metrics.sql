-- uses: listed_pumps
SELECT model, year(warranty_expiry_date)::INTEGER AS warranty_year, count(*) AS pumps,
       avg(service_age_days) AS avg_service_age
FROM listed_pumps
GROUP BY ALL
