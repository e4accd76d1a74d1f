-- Accepted price responses: times paired with prices by position.
WITH c AS (
SELECT *, CASE WHEN status IS NULL OR status < 200 OR status > 299 OR j IS NULL OR json_type(j) <> 'OBJECT'
            OR len(json_keys(j)) < 1 THEN 'no_data'
       WHEN NOT list_contains(json_keys(j), 'unix_seconds') THEN 'missing_key:unix_seconds'
       WHEN NOT list_contains(json_keys(j), 'price') THEN 'missing_key:price'
       WHEN NOT coalesce((json_type(j, '$.unix_seconds') = 'ARRAY' AND len(list_filter(json_type(j, '$.unix_seconds[*]'), lambda t: t NOT IN ('BIGINT', 'UBIGINT'))) = 0) AND (json_type(j, '$.price') = 'ARRAY' AND len(list_filter(json_type(j, '$.price[*]'), lambda t: t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))) = 0), false) THEN 'bad_type'
  END AS reason FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM price_responses) r
), a AS (
  SELECT request_id, bzn, start, "end", json_extract_string(j, '$.unit') AS unit,
         CAST(json_extract(j, '$.unix_seconds') AS BIGINT[]) AS ax, CAST(json_extract(j, '$.price') AS DOUBLE[]) AS p
  FROM c WHERE reason IS NULL
)
SELECT to_timestamp(ax[i + 1]) AS timestamp, p[i + 1] AS price, unit, bzn, start, "end", request_id
FROM a, LATERAL (SELECT unnest(range(least(len(ax), len(p)))) AS i) z
