-- Latest staged production row per country, timestamp and production type.
SELECT timestamp, value, production_type, country, start, "end" FROM (
  SELECT *, row_number() OVER (
    PARTITION BY country, timestamp, production_type
    ORDER BY loaded_at DESC, request_id DESC, value DESC NULLS LAST, start ASC NULLS FIRST, "end" ASC NULLS FIRST) AS rn
  FROM power_staging) WHERE rn = 1
