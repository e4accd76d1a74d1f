-- Flagship mart after staging all landed responses and merging them per region.
WITH merged_power AS (
SELECT coalesce(t_timestamp, s_timestamp) AS timestamp, CASE WHEN t_in IS NULL THEN s_value WHEN s_in IS NOT NULL AND chg THEN s_value ELSE t_value END AS value, coalesce(t_production_type, s_production_type) AS production_type, coalesce(t_country, s_country) AS country, CASE WHEN t_in IS NULL THEN s_start WHEN s_in IS NOT NULL AND chg THEN s_start ELSE t_start END AS start, CASE WHEN t_in IS NULL THEN s_end WHEN s_in IS NOT NULL AND chg THEN s_end ELSE t_end END AS "end" FROM (
  SELECT *, coalesce((t_value <> s_value) OR (t_start <> s_start) OR (t_end <> s_end), false) AS chg
  FROM (SELECT timestamp AS t_timestamp, value AS t_value, production_type AS t_production_type, country AS t_country, start AS t_start, "end" AS t_end, 1 AS t_in FROM power_current) t
  FULL OUTER JOIN (SELECT timestamp AS s_timestamp, value AS s_value, production_type AS s_production_type, country AS s_country, start AS s_start, "end" AS s_end, 1 AS s_in FROM (SELECT timestamp, value, production_type, country, start, "end" FROM (
  SELECT *, row_number() OVER (PARTITION BY country, timestamp, production_type
                               ORDER BY fetched_at DESC, request_id DESC, series_pos DESC, pos DESC) AS rn
  FROM (WITH c AS (
SELECT *, CASE WHEN status IS NULL OR status < 200 OR status > 299 OR j IS NULL OR json_type(j) <> 'OBJECT'
            OR len(json_keys(j)) < 1 THEN 'no_data'
       WHEN NOT list_contains(json_keys(j), 'unix_seconds') THEN 'missing_key:unix_seconds'
       WHEN NOT list_contains(json_keys(j), 'production_types') THEN 'missing_key:production_types'
       WHEN NOT coalesce((json_type(j, '$.unix_seconds') = 'ARRAY' AND len(list_filter(json_type(j, '$.unix_seconds[*]'), lambda t: t NOT IN ('BIGINT', 'UBIGINT'))) = 0) AND (json_type(j, '$.production_types') = 'ARRAY' AND len(list_filter(json_extract(j, '$.production_types[*]'),
         lambda s: NOT coalesce(json_type(s) = 'OBJECT' AND json_type(s, '$.name') = 'VARCHAR' AND json_type(s, '$.data') = 'ARRAY'
              AND len(list_filter(json_type(s, '$.data[*]'), lambda t: t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))) = 0, false))) = 0), false) THEN 'bad_type'
  END AS reason FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM power_responses) r
), a AS (
  SELECT request_id, country, start, "end", fetched_at, CAST(json_extract(j, '$.unix_seconds') AS BIGINT[]) AS ax,
         json_extract(j, '$.production_types[*]') AS series
  FROM c WHERE reason IS NULL
), s AS (
  SELECT request_id, country, start, "end", fetched_at, ax, k AS series_pos, json_extract_string(series[k + 1], '$.name') AS production_type,
         CAST(json_extract(series[k + 1], '$.data') AS DOUBLE[]) AS d
  FROM a, LATERAL (SELECT unnest(range(len(series))) AS k) z
)
SELECT to_timestamp(ax[i + 1]) AS timestamp, d[i + 1] AS value, production_type, country, start, "end", request_id,
       fetched_at, series_pos, i AS pos
FROM s, LATERAL (SELECT unnest(range(least(len(ax), len(d)))) AS i) z) st) x WHERE rn = 1) src) s ON t.t_country = s.s_country AND t.t_timestamp = s.s_timestamp AND t.t_production_type = s.s_production_type) j
), merged_price AS (
SELECT coalesce(t_timestamp, s_timestamp) AS timestamp, CASE WHEN t_in IS NULL THEN s_price WHEN s_in IS NOT NULL AND chg THEN s_price ELSE t_price END AS price, CASE WHEN t_in IS NULL THEN s_unit WHEN s_in IS NOT NULL AND chg THEN s_unit ELSE t_unit END AS unit, coalesce(t_bzn, s_bzn) AS bzn, CASE WHEN t_in IS NULL THEN s_start ELSE t_start END AS start, CASE WHEN t_in IS NULL THEN s_end ELSE t_end END AS "end" FROM (
  SELECT *, coalesce((t_price <> s_price) OR (t_unit <> s_unit), false) AS chg
  FROM (SELECT timestamp AS t_timestamp, price AS t_price, unit AS t_unit, bzn AS t_bzn, start AS t_start, "end" AS t_end, 1 AS t_in FROM price_current) t
  FULL OUTER JOIN (SELECT timestamp AS s_timestamp, price AS s_price, unit AS s_unit, bzn AS s_bzn, start AS s_start, "end" AS s_end, 1 AS s_in FROM (SELECT timestamp, price, unit, bzn, start, "end" FROM (
  SELECT *, row_number() OVER (PARTITION BY bzn, timestamp
                               ORDER BY fetched_at DESC, request_id DESC, series_pos DESC, pos DESC) AS rn
  FROM (WITH c AS (
SELECT *, CASE WHEN status IS NULL OR status < 200 OR status > 299 OR j IS NULL OR json_type(j) <> 'OBJECT'
            OR len(json_keys(j)) < 1 THEN 'no_data'
       WHEN NOT list_contains(json_keys(j), 'unix_seconds') THEN 'missing_key:unix_seconds'
       WHEN NOT list_contains(json_keys(j), 'price') THEN 'missing_key:price'
       WHEN NOT coalesce((json_type(j, '$.unix_seconds') = 'ARRAY' AND len(list_filter(json_type(j, '$.unix_seconds[*]'), lambda t: t NOT IN ('BIGINT', 'UBIGINT'))) = 0) AND (json_type(j, '$.price') = 'ARRAY' AND len(list_filter(json_type(j, '$.price[*]'), lambda t: t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))) = 0), false) THEN 'bad_type'
  END AS reason FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM price_responses) r
), a AS (
  SELECT request_id, bzn, start, "end", fetched_at, json_extract_string(j, '$.unit') AS unit,
         CAST(json_extract(j, '$.unix_seconds') AS BIGINT[]) AS ax, CAST(json_extract(j, '$.price') AS DOUBLE[]) AS p
  FROM c WHERE reason IS NULL
)
SELECT to_timestamp(ax[i + 1]) AS timestamp, p[i + 1] AS price, unit, bzn, start, "end", request_id, fetched_at,
       0 AS series_pos, i AS pos
FROM a, LATERAL (SELECT unnest(range(least(len(ax), len(p)))) AS i) z) st) x WHERE rn = 1) src) s ON t.t_bzn = s.s_bzn AND t.t_timestamp = s.s_timestamp) j
), wind AS (
  SELECT strftime(timezone('UTC', timestamp), '%Y-%m-%d') AS date, production_type, sum(value) AS total_net_power
  FROM merged_power
  WHERE production_type IN ('onshore wind', 'offshore wind') AND timestamp IS NOT NULL
  GROUP BY 1, 2
), daily_price AS (
  SELECT strftime(timezone('UTC', timestamp), '%Y-%m-%d') AS date, avg(price) AS avg_price
  FROM merged_price WHERE timestamp IS NOT NULL GROUP BY 1
)
SELECT w.date, w.production_type, w.total_net_power, p.avg_price
FROM wind w JOIN daily_price p ON w.date = p.date
