-- First production table: latest staged row per timestamp, type, country and window.
SELECT timestamp, value, production_type, country, start, "end" FROM (
  SELECT *, row_number() OVER (
    PARTITION BY timestamp, production_type, country, start, "end"
    ORDER BY loaded_at DESC, request_id DESC, value DESC NULLS LAST) AS rn
  FROM power_staging) WHERE rn = 1
