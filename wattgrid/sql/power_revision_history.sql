-- Versions of each staged production value with the time each was valid.
WITH loads AS (
  SELECT country, timestamp, production_type, loaded_at, value FROM power_staging
  QUALIFY row_number() OVER (PARTITION BY country, timestamp, production_type, loaded_at
                             ORDER BY request_id DESC, value DESC NULLS LAST) = 1
), marked AS (
  SELECT *, row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w AS starts
  FROM loads WINDOW w AS (PARTITION BY country, timestamp, production_type ORDER BY loaded_at)
)
SELECT country, timestamp, production_type, row_number() OVER w AS version, value, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to
FROM marked WHERE starts WINDOW w AS (PARTITION BY country, timestamp, production_type ORDER BY loaded_at)
