-- Rows per action of the three unscoped merges; all twelve combinations.
WITH acts AS (
SELECT 'public_power' AS dataset, action FROM (
WITH s AS (
SELECT timestamp, value, production_type, country, start, "end" FROM (
  SELECT *, row_number() OVER (
    PARTITION BY timestamp, production_type
    ORDER BY loaded_at DESC, request_id DESC, value DESC NULLS LAST, country ASC NULLS FIRST, start ASC NULLS FIRST, "end" ASC NULLS FIRST) AS rn
  FROM power_staging) WHERE rn = 1
), j AS (
  SELECT *, coalesce((t_value <> s_value) OR (t_country <> s_country) OR (t_start <> s_start) OR (t_end <> s_end), false) AS chg
  FROM (SELECT timestamp AS t_timestamp, value AS t_value, production_type AS t_production_type, country AS t_country, start AS t_start, "end" AS t_end, 1 AS t_in FROM power_current) t
  FULL OUTER JOIN (SELECT timestamp AS s_timestamp, value AS s_value, production_type AS s_production_type, country AS s_country, start AS s_start, "end" AS s_end, 1 AS s_in FROM s) s ON t.t_timestamp = s.s_timestamp AND t.t_production_type = s.s_production_type
)
SELECT coalesce(t_timestamp, s_timestamp) AS timestamp, CASE WHEN t_in IS NULL THEN s_value WHEN s_in IS NOT NULL AND chg THEN s_value ELSE t_value END AS value, coalesce(t_production_type, s_production_type) AS production_type, CASE WHEN t_in IS NULL THEN s_country WHEN s_in IS NOT NULL AND chg THEN s_country ELSE t_country END AS country, CASE WHEN t_in IS NULL THEN s_start WHEN s_in IS NOT NULL AND chg THEN s_start ELSE t_start END AS start, CASE WHEN t_in IS NULL THEN s_end WHEN s_in IS NOT NULL AND chg THEN s_end ELSE t_end END AS "end",
  CASE WHEN s_in IS NULL THEN 'retained' WHEN t_in IS NULL THEN 'inserted'
       WHEN chg THEN 'updated' ELSE 'unchanged' END AS action
FROM j
) m_public_power
UNION ALL
SELECT 'price' AS dataset, action FROM (
WITH s AS (
SELECT timestamp, price, unit, bzn, start, "end" FROM (
  SELECT *, row_number() OVER (
    PARTITION BY timestamp
    ORDER BY loaded_at DESC, request_id DESC, price DESC NULLS LAST, unit ASC NULLS FIRST, bzn ASC NULLS FIRST, start ASC NULLS FIRST, "end" ASC NULLS FIRST) AS rn
  FROM price_staging) WHERE rn = 1
), j AS (
  SELECT *, coalesce((t_price <> s_price) OR (t_unit <> s_unit), false) AS chg
  FROM (SELECT timestamp AS t_timestamp, price AS t_price, unit AS t_unit, bzn AS t_bzn, start AS t_start, "end" AS t_end, 1 AS t_in FROM price_current) t
  FULL OUTER JOIN (SELECT timestamp AS s_timestamp, price AS s_price, unit AS s_unit, bzn AS s_bzn, start AS s_start, "end" AS s_end, 1 AS s_in FROM s) s ON t.t_timestamp = s.s_timestamp
)
SELECT coalesce(t_timestamp, s_timestamp) AS timestamp, CASE WHEN t_in IS NULL THEN s_price WHEN s_in IS NOT NULL AND chg THEN s_price ELSE t_price END AS price, CASE WHEN t_in IS NULL THEN s_unit WHEN s_in IS NOT NULL AND chg THEN s_unit ELSE t_unit END AS unit, CASE WHEN t_in IS NULL THEN s_bzn ELSE t_bzn END AS bzn, CASE WHEN t_in IS NULL THEN s_start ELSE t_start END AS start, CASE WHEN t_in IS NULL THEN s_end ELSE t_end END AS "end",
  CASE WHEN s_in IS NULL THEN 'retained' WHEN t_in IS NULL THEN 'inserted'
       WHEN chg THEN 'updated' ELSE 'unchanged' END AS action
FROM j
) m_price
UNION ALL
SELECT 'installed_power' AS dataset, action FROM (
WITH s AS (
SELECT year, installed_power, production_type, country, time_step, installation_decommission FROM (
  SELECT *, row_number() OVER (
    PARTITION BY year, production_type
    ORDER BY loaded_at DESC, request_id DESC, installed_power DESC NULLS LAST, country ASC NULLS FIRST, time_step ASC NULLS FIRST, installation_decommission ASC NULLS FIRST) AS rn
  FROM capacity_staging) WHERE rn = 1
), j AS (
  SELECT *, coalesce((t_installed_power <> s_installed_power), false) AS chg
  FROM (SELECT year AS t_year, installed_power AS t_installed_power, production_type AS t_production_type, country AS t_country, time_step AS t_time_step, installation_decommission AS t_installation_decommission, 1 AS t_in FROM capacity_current) t
  FULL OUTER JOIN (SELECT year AS s_year, installed_power AS s_installed_power, production_type AS s_production_type, country AS s_country, time_step AS s_time_step, installation_decommission AS s_installation_decommission, 1 AS s_in FROM s) s ON t.t_year = s.s_year AND t.t_production_type = s.s_production_type
)
SELECT coalesce(t_year, s_year) AS year, CASE WHEN t_in IS NULL THEN s_installed_power WHEN s_in IS NOT NULL AND chg THEN s_installed_power ELSE t_installed_power END AS installed_power, coalesce(t_production_type, s_production_type) AS production_type, CASE WHEN t_in IS NULL THEN s_country ELSE t_country END AS country, CASE WHEN t_in IS NULL THEN s_time_step ELSE t_time_step END AS time_step, CASE WHEN t_in IS NULL THEN s_installation_decommission ELSE t_installation_decommission END AS installation_decommission,
  CASE WHEN s_in IS NULL THEN 'retained' WHEN t_in IS NULL THEN 'inserted'
       WHEN chg THEN 'updated' ELSE 'unchanged' END AS action
FROM j
) m_installed_power
), grid AS (
  SELECT d.dataset, a.action FROM (VALUES ('public_power'), ('price'), ('installed_power')) d(dataset),
  (VALUES ('inserted'), ('updated'), ('unchanged'), ('retained')) a(action)
)
SELECT g.dataset, g.action, CAST(count(x.action) AS BIGINT) AS n
FROM grid g LEFT JOIN acts x ON g.dataset = x.dataset AND g.action = x.action
GROUP BY g.dataset, g.action
