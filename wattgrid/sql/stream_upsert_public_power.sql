-- Current production rows upserted with the latest staged row per complete key;
-- staged rows with a NULL key part are appended as they are.
WITH latest AS (
SELECT timestamp, value, production_type, country, start, "end" FROM (
  SELECT *, row_number() OVER (
    PARTITION BY country, timestamp, production_type
    ORDER BY loaded_at DESC, request_id DESC, value DESC NULLS LAST, start ASC NULLS FIRST, "end" ASC NULLS FIRST) AS rn
  FROM power_staging) WHERE rn = 1
), winners AS (
  SELECT * FROM latest WHERE country IS NOT NULL AND timestamp IS NOT NULL AND production_type IS NOT NULL
)
SELECT c.timestamp, c.value, c.production_type, c.country, c.start, c."end"
FROM power_current c
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.country = c.country AND w.timestamp = c.timestamp
                  AND w.production_type = c.production_type)
UNION ALL
SELECT timestamp, value, production_type, country, start, "end" FROM winners
UNION ALL
SELECT timestamp, value, production_type, country, start, "end" FROM power_staging
WHERE country IS NULL OR timestamp IS NULL OR production_type IS NULL
