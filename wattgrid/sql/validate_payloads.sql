-- Presence checks of every landed response of the three datasets.
SELECT 'public_power' AS dataset, request_id, reason IS NULL AS is_valid, reason FROM (
  SELECT request_id, CASE WHEN status IS NULL OR status < 200 OR status > 299 OR j IS NULL OR json_type(j) <> 'OBJECT'
            OR len(json_keys(j)) < 1 THEN 'no_data'
       WHEN NOT list_contains(json_keys(j), 'unix_seconds') THEN 'missing_key:unix_seconds'
       WHEN NOT list_contains(json_keys(j), 'production_types') THEN 'missing_key:production_types'
  END AS reason FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM power_responses) r) x
UNION ALL
SELECT 'price' AS dataset, request_id, reason IS NULL AS is_valid, reason FROM (
  SELECT request_id, CASE WHEN status IS NULL OR status < 200 OR status > 299 OR j IS NULL OR json_type(j) <> 'OBJECT'
            OR len(json_keys(j)) < 1 THEN 'no_data'
       WHEN NOT list_contains(json_keys(j), 'unix_seconds') THEN 'missing_key:unix_seconds'
       WHEN NOT list_contains(json_keys(j), 'price') THEN 'missing_key:price'
  END AS reason FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM price_responses) r) x
UNION ALL
SELECT 'installed_power' AS dataset, request_id, reason IS NULL AS is_valid, reason FROM (
  SELECT request_id, CASE WHEN status IS NULL OR status < 200 OR status > 299 OR j IS NULL OR json_type(j) <> 'OBJECT'
            OR len(json_keys(j)) < 1 THEN 'no_data'
       WHEN NOT list_contains(json_keys(j), 'time') THEN 'missing_key:time'
       WHEN NOT list_contains(json_keys(j), 'production_types') THEN 'missing_key:production_types'
  END AS reason FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM capacity_responses) r) x
