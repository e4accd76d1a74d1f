-- Longest runs of incomplete production or price days per country or zone.
WITH p AS (SELECT country AS scope, timezone('UTC', timestamp) AS t FROM power_current WHERE value IS NOT NULL),
q AS (SELECT bzn AS scope, timezone('UTC', timestamp) AS t FROM price_current WHERE price IS NOT NULL),
span AS (
  SELECT CAST(min(t) AS DATE) AS a, CAST(max(t) AS DATE) AS b
  FROM (SELECT timezone('UTC', timestamp) AS t FROM power_current UNION ALL SELECT timezone('UTC', timestamp) FROM price_current)
), days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
complete AS (
  SELECT 'public_power' AS dataset, scope, CAST(t AS DATE) AS day FROM p
  GROUP BY ALL HAVING count(DISTINCT time_bucket(INTERVAL 15 MINUTE, t)) = 96
  UNION ALL
  SELECT 'price', scope, day FROM (
    SELECT scope, CAST(t AS DATE) AS day, count(DISTINCT date_trunc('hour', t)) AS hours,
           count(DISTINCT time_bucket(INTERVAL 15 MINUTE, t)) AS quarters
    FROM q GROUP BY ALL
  ) WHERE CASE WHEN day >= DATE '2024-10-01' THEN quarters = 96 ELSE hours = 24 END
), scopes AS (
  SELECT DISTINCT 'public_power' AS dataset, country AS scope FROM zone_map
  UNION ALL SELECT DISTINCT 'price', bzn FROM zone_map
), missing AS (
  SELECT dataset, scope, day, day - CAST(row_number() OVER (PARTITION BY dataset, scope ORDER BY day) AS INTEGER) AS run
  FROM scopes CROSS JOIN days ANTI JOIN complete USING (dataset, scope, day)
)
SELECT dataset, CASE WHEN dataset = 'public_power' THEN scope END AS country, CASE WHEN dataset = 'price' THEN scope END AS bzn,
       CAST(min(day) AS VARCHAR) AS "start", CAST(max(day) AS VARCHAR) AS "end", count(*) AS n_days
FROM missing GROUP BY dataset, scope, run
