-- Price merge on timestamp; price and unit are assigned.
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
