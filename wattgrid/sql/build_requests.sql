-- Requests per dataset, scope and one-day window from 2024-01-01 to 2024-01-31.
WITH w AS (
  SELECT CAST(d AS DATE) AS s, least(CAST(d AS DATE) + INTERVAL 0 DAY, DATE '2024-01-31') AS e
  FROM range(DATE '2024-01-01', DATE '2024-01-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), countries AS (
  SELECT DISTINCT country FROM zone_map WHERE country IS NOT NULL
), zones AS (
  SELECT DISTINCT bzn FROM zone_map WHERE bzn IS NOT NULL
)
SELECT 'public_power' AS dataset, country, CAST(NULL AS VARCHAR) AS bzn, strftime(s, '%Y-%m-%d') AS start,
       strftime(CAST(e AS DATE), '%Y-%m-%d') AS "end", CAST(NULL AS VARCHAR) AS time_step,
       CAST(NULL AS VARCHAR) AS installation_decommission
FROM countries, w
UNION ALL
SELECT 'price', NULL, bzn, strftime(s, '%Y-%m-%d'), strftime(CAST(e AS DATE), '%Y-%m-%d'), NULL, NULL FROM zones, w
UNION ALL
SELECT 'installed_power', country, NULL, NULL, NULL, 'yearly', 'false' FROM countries
