-- Pearson correlation of daily wind production and daily mean price per wind type.
WITH wind AS (
  SELECT strftime(timezone('UTC', timestamp), '%Y-%m-%d') AS date, production_type, sum(value) AS total_net_power
  FROM power_current
  WHERE production_type IN ('onshore wind', 'offshore wind') AND timestamp IS NOT NULL
  GROUP BY 1, 2
), daily_price AS (
  SELECT strftime(timezone('UTC', timestamp), '%Y-%m-%d') AS date, avg(price) AS avg_price
  FROM price_current WHERE timestamp IS NOT NULL GROUP BY 1
), pairs AS (
  SELECT w.production_type, 
         CASE WHEN p.avg_price IS NOT NULL THEN w.total_net_power END AS x,
         CASE WHEN w.total_net_power IS NOT NULL THEN p.avg_price END AS y
  FROM wind w JOIN daily_price p ON w.date = p.date
)
SELECT production_type, count(x) AS n_days,
       CASE WHEN count(x) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS correlation
FROM pairs GROUP BY 1
