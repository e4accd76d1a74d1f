-- 30-minute mean production per country and type over the latest staged row per key.
SELECT country, to_timestamp(floor(epoch(timestamp) / 1800) * 1800) AS interval_start, production_type,
       avg(value) AS avg_production
FROM (
SELECT timestamp, value, production_type, country, start, "end" FROM (
  SELECT *, row_number() OVER (
    PARTITION BY country, timestamp, production_type
    ORDER BY loaded_at DESC, request_id DESC, value DESC NULLS LAST, start ASC NULLS FIRST, "end" ASC NULLS FIRST) AS rn
  FROM power_staging) WHERE rn = 1
) d WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3
