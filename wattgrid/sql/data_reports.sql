-- Mean output per type, the highest price and total capacity per year.
SELECT 'average_value' AS report, production_type AS label, avg(value) AS value FROM power_current GROUP BY ALL
UNION ALL SELECT 'max_price', NULL, max(price) FROM price_current
UNION ALL SELECT 'total_power', CAST(year AS VARCHAR), sum(installed_power) FROM capacity_current GROUP BY year
