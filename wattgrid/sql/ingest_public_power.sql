-- Accepted production responses: one row per series and axis position, paired by position.
WITH c AS (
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
SELECT to_timestamp(ax[i + 1]) AS timestamp, d[i + 1] AS value, production_type, country, start, "end", request_id
FROM s, LATERAL (SELECT unnest(range(least(len(ax), len(d)))) AS i) z
