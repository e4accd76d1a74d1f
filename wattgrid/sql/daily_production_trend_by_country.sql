-- Daily production totals per country and production type.
SELECT country, strftime(timezone('UTC', timestamp), '%Y-%m-%d') AS date, production_type, sum(value) AS total_production
FROM power_current GROUP BY 1, 2, 3
