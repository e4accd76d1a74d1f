-- Daily wind production per country beside the mean price of each zone serving it.
WITH wind AS (
  SELECT country, strftime(timezone('UTC', timestamp), '%Y-%m-%d') AS date, production_type,
         sum(value) AS total_net_power
  FROM power_current
  WHERE production_type IN ('onshore wind', 'offshore wind') AND timestamp IS NOT NULL AND country IS NOT NULL
  GROUP BY 1, 2, 3
), daily_price AS (
  SELECT bzn, strftime(timezone('UTC', timestamp), '%Y-%m-%d') AS date, avg(price) AS avg_price
  FROM price_current WHERE timestamp IS NOT NULL AND bzn IS NOT NULL GROUP BY 1, 2
), zones AS (
  SELECT DISTINCT country, bzn FROM zone_map WHERE country IS NOT NULL AND bzn IS NOT NULL
)
SELECT w.country, z.bzn, w.date, w.production_type, w.total_net_power, p.avg_price
FROM wind w JOIN zones z ON w.country = z.country
JOIN daily_price p ON p.bzn = z.bzn AND p.date = w.date
