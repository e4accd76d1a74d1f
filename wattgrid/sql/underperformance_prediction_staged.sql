-- Mean of every staged production value per timestamp and production type.
SELECT timestamp, production_type, avg(value) AS avg_production
FROM power_staging GROUP BY 1, 2
