-- Capacity merge on year and production type.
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
