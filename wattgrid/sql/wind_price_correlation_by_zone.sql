-- Pearson correlation of daily wind production and daily zone price per country, zone and type.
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
), pairs AS (
  SELECT w.country, z.bzn, w.production_type, 
         CASE WHEN p.avg_price IS NOT NULL THEN w.total_net_power END AS x,
         CASE WHEN w.total_net_power IS NOT NULL THEN p.avg_price END AS y
  FROM wind w JOIN zones z ON w.country = z.country
  JOIN daily_price p ON p.bzn = z.bzn AND p.date = w.date
)
SELECT country, bzn, production_type, count(x) AS n_days,
       CASE WHEN count(x) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS correlation
FROM pairs GROUP BY 1, 2, 3
