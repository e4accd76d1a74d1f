-- Capacity responses of every time step under the first day of each labelled period.
WITH c AS (
SELECT *, CASE WHEN status IS NULL OR status < 200 OR status > 299 OR j IS NULL OR json_type(j) <> 'OBJECT'
            OR len(json_keys(j)) < 1 THEN 'no_data'
       WHEN NOT list_contains(json_keys(j), 'time') THEN 'missing_key:time'
       WHEN NOT list_contains(json_keys(j), 'production_types') THEN 'missing_key:production_types'
       WHEN NOT coalesce((json_type(j, '$.time') = 'ARRAY' AND len(list_filter(json_type(j, '$.time[*]'), lambda t: t NOT IN ('VARCHAR'))) = 0) AND (json_type(j, '$.production_types') = 'ARRAY' AND len(list_filter(json_extract(j, '$.production_types[*]'),
         lambda s: NOT coalesce(json_type(s) = 'OBJECT' AND json_type(s, '$.name') = 'VARCHAR' AND json_type(s, '$.data') = 'ARRAY'
              AND len(list_filter(json_type(s, '$.data[*]'), lambda t: t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))) = 0, false))) = 0), false) THEN 'bad_type'
       WHEN NOT coalesce(len(list_filter(CAST(json_extract(j, '$.time') AS VARCHAR[]), lambda x: NOT coalesce(CASE time_step
         WHEN 'yearly' THEN regexp_full_match(x, '[0-9]{4}') AND TRY_CAST(x || '-01-01' AS DATE) IS NOT NULL
         WHEN 'monthly' THEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}') AND TRY_CAST(x || '-01' AS DATE) IS NOT NULL
         WHEN 'daily' THEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(x AS DATE) IS NOT NULL END, false))) = 0, false) THEN 'bad_label'
  END AS reason FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM capacity_responses) r
), a AS (
  SELECT request_id, country, time_step, installation_decommission, fetched_at, CAST(json_extract(j, '$.time') AS VARCHAR[]) AS ax,
         json_extract(j, '$.production_types[*]') AS series
  FROM c WHERE reason IS NULL
), s AS (
  SELECT request_id, country, time_step, installation_decommission, fetched_at, ax, k AS series_pos, json_extract_string(series[k + 1], '$.name') AS production_type,
         CAST(json_extract(series[k + 1], '$.data') AS DOUBLE[]) AS d
  FROM a, LATERAL (SELECT unnest(range(len(series))) AS k) z
)
SELECT CAST(ax[i + 1] || CASE time_step WHEN 'yearly' THEN '-01-01' WHEN 'monthly' THEN '-01' ELSE '' END AS DATE) AS period_start, d[i + 1] AS installed_power, production_type, country, time_step,
       installation_decommission, request_id
FROM s, LATERAL (SELECT unnest(range(least(len(ax), len(d)))) AS i) z
