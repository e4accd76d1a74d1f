-- Latest staged price row per bidding zone and timestamp.
SELECT timestamp, price, unit, bzn, start, "end" FROM (
  SELECT *, row_number() OVER (
    PARTITION BY bzn, timestamp
    ORDER BY loaded_at DESC, request_id DESC, price DESC NULLS LAST, unit ASC NULLS FIRST, start ASC NULLS FIRST, "end" ASC NULLS FIRST) AS rn
  FROM price_staging) WHERE rn = 1
