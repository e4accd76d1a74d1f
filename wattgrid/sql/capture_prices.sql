-- Monthly mean price of the hours in which each type produced, plain and weighted by output.
WITH prices AS (
  SELECT bzn, timestamp AS t, avg(price) AS price FROM price_current
  WHERE price IS NOT NULL AND bzn IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
), output AS (
  SELECT c.country, z.bzn, production_type, value, timestamp AS t
  FROM power_current c JOIN (SELECT DISTINCT country, bzn FROM zone_map) z ON c.country = z.country
  WHERE value > 0 AND timestamp IS NOT NULL
), priced AS (
  SELECT o.*, p.price FROM output o ASOF JOIN prices p ON o.bzn = p.bzn AND o.t >= p.t
  WHERE date_trunc('hour', o.t) = date_trunc('hour', p.t)
)
SELECT country, bzn, production_type, strftime(timezone('UTC', t), '%Y-%m') AS month, count(*) AS n_intervals,
       avg(price) AS avg_price, sum(price * value) / sum(value) AS capture_price
FROM priced GROUP BY ALL
