-- Unconditional upsert of the latest staged row per (timestamp, production_type).
WITH s AS (
SELECT timestamp, value, production_type, country, start, "end" FROM (
  SELECT *, row_number() OVER (
    PARTITION BY timestamp, production_type
    ORDER BY loaded_at DESC, request_id DESC, value DESC NULLS LAST, country ASC NULLS FIRST, start ASC NULLS FIRST, "end" ASC NULLS FIRST) AS rn
  FROM power_staging) WHERE rn = 1
)
SELECT CASE WHEN s_in IS NOT NULL THEN s_timestamp ELSE t_timestamp END AS timestamp,
       CASE WHEN s_in IS NOT NULL THEN s_value ELSE t_value END AS value,
       CASE WHEN s_in IS NOT NULL THEN s_production_type ELSE t_production_type END AS production_type,
       CASE WHEN s_in IS NOT NULL THEN s_country ELSE t_country END AS country,
       CASE WHEN s_in IS NOT NULL THEN s_start ELSE t_start END AS start,
       CASE WHEN s_in IS NOT NULL THEN s_end ELSE t_end END AS "end"
FROM (SELECT timestamp AS t_timestamp, value AS t_value, production_type AS t_production_type, country AS t_country,
             start AS t_start, "end" AS t_end, 1 AS t_in FROM power_current) t
FULL OUTER JOIN (SELECT timestamp AS s_timestamp, value AS s_value, production_type AS s_production_type,
             country AS s_country, start AS s_start, "end" AS s_end, 1 AS s_in FROM s) s
  ON t.t_timestamp = s.s_timestamp AND t.t_production_type = s.s_production_type
