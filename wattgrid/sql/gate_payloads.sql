-- Every landed response that may not be staged, with the first failing check.
SELECT 'public_power' AS dataset, request_id, status, reason, body FROM (
SELECT *, CASE WHEN status IS NULL OR status < 200 OR status > 299 OR j IS NULL OR json_type(j) <> 'OBJECT'
            OR len(json_keys(j)) < 1 THEN 'no_data'
       WHEN NOT list_contains(json_keys(j), 'unix_seconds') THEN 'missing_key:unix_seconds'
       WHEN NOT list_contains(json_keys(j), 'production_types') THEN 'missing_key:production_types'
       WHEN NOT coalesce((json_type(j, '$.unix_seconds') = 'ARRAY' AND len(list_filter(json_type(j, '$.unix_seconds[*]'), lambda t: t NOT IN ('BIGINT', 'UBIGINT'))) = 0) AND (json_type(j, '$.production_types') = 'ARRAY' AND len(list_filter(json_extract(j, '$.production_types[*]'),
         lambda s: NOT coalesce(json_type(s) = 'OBJECT' AND json_type(s, '$.name') = 'VARCHAR' AND json_type(s, '$.data') = 'ARRAY'
              AND len(list_filter(json_type(s, '$.data[*]'), lambda t: t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))) = 0, false))) = 0), false) THEN 'bad_type'
  END AS reason FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM power_responses) r
) c WHERE reason IS NOT NULL
UNION ALL
SELECT 'price' AS dataset, request_id, status, reason, body FROM (
SELECT *, CASE WHEN status IS NULL OR status < 200 OR status > 299 OR j IS NULL OR json_type(j) <> 'OBJECT'
            OR len(json_keys(j)) < 1 THEN 'no_data'
       WHEN NOT list_contains(json_keys(j), 'unix_seconds') THEN 'missing_key:unix_seconds'
       WHEN NOT list_contains(json_keys(j), 'price') THEN 'missing_key:price'
       WHEN NOT coalesce((json_type(j, '$.unix_seconds') = 'ARRAY' AND len(list_filter(json_type(j, '$.unix_seconds[*]'), lambda t: t NOT IN ('BIGINT', 'UBIGINT'))) = 0) AND (json_type(j, '$.price') = 'ARRAY' AND len(list_filter(json_type(j, '$.price[*]'), lambda t: t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))) = 0), false) THEN 'bad_type'
  END AS reason FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM price_responses) r
) c WHERE reason IS NOT NULL
UNION ALL
SELECT 'installed_power' AS dataset, request_id, status, reason, body FROM (
SELECT *, CASE WHEN status IS NULL OR status < 200 OR status > 299 OR j IS NULL OR json_type(j) <> 'OBJECT'
            OR len(json_keys(j)) < 1 THEN 'no_data'
       WHEN NOT list_contains(json_keys(j), 'time') THEN 'missing_key:time'
       WHEN NOT list_contains(json_keys(j), 'production_types') THEN 'missing_key:production_types'
       WHEN NOT coalesce((json_type(j, '$.time') = 'ARRAY' AND len(list_filter(json_type(j, '$.time[*]'), lambda t: t NOT IN ('VARCHAR'))) = 0) AND (json_type(j, '$.production_types') = 'ARRAY' AND len(list_filter(json_extract(j, '$.production_types[*]'),
         lambda s: NOT coalesce(json_type(s) = 'OBJECT' AND json_type(s, '$.name') = 'VARCHAR' AND json_type(s, '$.data') = 'ARRAY'
              AND len(list_filter(json_type(s, '$.data[*]'), lambda t: t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))) = 0, false))) = 0), false) THEN 'bad_type'
       WHEN NOT coalesce(len(list_filter(CAST(json_extract(j, '$.time') AS VARCHAR[]), lambda x: NOT (regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL))) = 0, false) THEN 'bad_label'
  END AS reason FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM capacity_responses) r
) c WHERE reason IS NOT NULL
