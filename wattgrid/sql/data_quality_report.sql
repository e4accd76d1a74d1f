-- Staged rows of each country or zone that fail each quality check.
WITH power AS (
  SELECT country AS scope,
    country IS NULL OR timestamp IS NULL OR production_type IS NULL AS null_key,
    value IS NULL AS null_value,
    row_number() OVER (PARTITION BY timestamp, value, production_type, country, "start", "end", request_id, loaded_at) > 1 AS repeated_row,
    NOT null_key AND coalesce(min(value) OVER k < max(value) OVER k, false) AS conflicting_value,
    coalesce(CAST(timezone('UTC', timestamp) AS DATE) < CAST("start" AS DATE), false)
      OR coalesce(CAST(timezone('UTC', timestamp) AS DATE) > CAST("end" AS DATE), false) AS outside_window,
    production_type IS NOT NULL AND NOT EXISTS (FROM power_current c WHERE c.production_type = s.production_type) AS unknown_type
  FROM power_staging s WINDOW k AS (PARTITION BY request_id, country, timestamp, production_type)
), price AS (
  SELECT bzn AS scope, bzn IS NULL OR timestamp IS NULL AS null_key, price IS NULL AS null_value,
    row_number() OVER (PARTITION BY timestamp, price, unit, bzn, "start", "end", request_id, loaded_at) > 1 AS repeated_row,
    NOT null_key AND coalesce(min(price) OVER k < max(price) OVER k, false) AS conflicting_value,
    coalesce(CAST(timezone('UTC', timestamp) AS DATE) < CAST("start" AS DATE), false)
      OR coalesce(CAST(timezone('UTC', timestamp) AS DATE) > CAST("end" AS DATE), false) AS outside_window
  FROM price_staging WINDOW k AS (PARTITION BY request_id, bzn, timestamp)
), capacity AS (
  SELECT country AS scope,
    country IS NULL OR installation_decommission IS NULL OR year IS NULL OR production_type IS NULL AS null_key,
    installed_power IS NULL AS null_value,
    row_number() OVER (PARTITION BY year, installed_power, production_type, country, time_step, installation_decommission, request_id, loaded_at) > 1 AS repeated_row,
    NOT null_key AND coalesce(min(installed_power) OVER k < max(installed_power) OVER k, false) AS conflicting_value,
    production_type IS NOT NULL AND NOT EXISTS (FROM power_current c WHERE c.production_type = s.production_type) AS unknown_type
  FROM capacity_staging s WINDOW k AS (PARTITION BY request_id, country, installation_decommission, year, production_type)
), counted AS (
  SELECT 'public_power' AS dataset, scope, count(*) AS n_rows, count_if(null_key) AS null_key, count_if(null_value) AS null_value,
    count_if(repeated_row) AS repeated_row, count_if(conflicting_value) AS conflicting_value,
    count_if(outside_window) AS outside_window, count_if(unknown_type) AS unknown_type FROM power GROUP BY scope
  UNION ALL
  SELECT 'price', scope, count(*), count_if(null_key), count_if(null_value), count_if(repeated_row), count_if(conflicting_value),
    count_if(outside_window), NULL FROM price GROUP BY scope
  UNION ALL
  SELECT 'installed_power', scope, count(*), count_if(null_key), count_if(null_value), count_if(repeated_row),
    count_if(conflicting_value), NULL, count_if(unknown_type) FROM capacity GROUP BY scope
)
SELECT dataset, scope, check_name, n_rows, n_failed
FROM (UNPIVOT counted ON null_key, null_value, repeated_row, conflicting_value, outside_window, unknown_type INTO NAME check_name VALUE n_failed)
