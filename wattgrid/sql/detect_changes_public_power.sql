-- Matched production rows whose value, country, start or end would change.
WITH s AS (
SELECT timestamp, value, production_type, country, start, "end" FROM (
  SELECT *, row_number() OVER (
    PARTITION BY timestamp, production_type
    ORDER BY loaded_at DESC, request_id DESC, value DESC NULLS LAST, country ASC NULLS FIRST, start ASC NULLS FIRST, "end" ASC NULLS FIRST) AS rn
  FROM power_staging) WHERE rn = 1
)
SELECT t.timestamp, t.production_type, t.value AS old_value, s.value AS new_value,
       t.country AS old_country, s.country AS new_country, t.start AS old_start, s.start AS new_start,
       t."end" AS old_end, s."end" AS new_end
FROM power_current t JOIN s ON t.timestamp = s.timestamp AND t.production_type = s.production_type
WHERE (t.value <> s.value) OR (t.country <> s.country) OR (t.start <> s.start) OR (t."end" <> s."end")
