-- Installed capacity per country and month from the latest monthly response per type.
WITH c AS (
SELECT *, CASE WHEN status IS NULL OR status < 200 OR status > 299 OR j IS NULL OR json_type(j) <> 'OBJECT'
            OR len(json_keys(j)) < 1 THEN 'no_data'
       WHEN NOT list_contains(json_keys(j), 'time') THEN 'missing_key:time'
       WHEN NOT list_contains(json_keys(j), 'production_types') THEN 'missing_key:production_types'
       WHEN NOT coalesce((json_type(j, '$.time') = 'ARRAY' AND len(list_filter(json_type(j, '$.time[*]'), lambda t: t NOT IN ('VARCHAR'))) = 0) AND (json_type(j, '$.production_types') = 'ARRAY' AND len(list_filter(json_extract(j, '$.production_types[*]'),
         lambda s: NOT coalesce(json_type(s) = 'OBJECT' AND json_type(s, '$.name') = 'VARCHAR' AND json_type(s, '$.data') = 'ARRAY'
              AND len(list_filter(json_type(s, '$.data[*]'), lambda t: t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))) = 0, false))) = 0), false) THEN 'bad_type'
  END AS reason FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM capacity_responses WHERE time_step = 'monthly') r
), a AS (
  SELECT request_id, country, time_step, installation_decommission, fetched_at, CAST(json_extract(j, '$.time') AS VARCHAR[]) AS ax,
         json_extract(j, '$.production_types[*]') AS series
  FROM c WHERE reason IS NULL
), s AS (
  SELECT request_id, country, time_step, installation_decommission, fetched_at, ax, k AS series_pos, json_extract_string(series[k + 1], '$.name') AS production_type,
         CAST(json_extract(series[k + 1], '$.data') AS DOUBLE[]) AS d
  FROM a, LATERAL (SELECT unnest(range(len(series))) AS k) z
), m AS (
  SELECT CAST(date_trunc('month', try_strptime(ax[i + 1], '%Y-%m')) AS DATE) AS period_start, d[i + 1] AS installed_power, production_type, country,
         installation_decommission, request_id, fetched_at, series_pos, i AS pos
  FROM s, LATERAL (SELECT unnest(range(least(len(ax), len(d)))) AS i) z
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY country, period_start, production_type
                                 ORDER BY fetched_at DESC, request_id DESC, series_pos DESC, pos DESC) AS rn
    FROM m WHERE installation_decommission = 'false' AND period_start IS NOT NULL) x
  WHERE rn = 1
)
SELECT country, period_start, sum(installed_power) AS total_power, count(installed_power) AS n_types
FROM kept GROUP BY 1, 2
