-- Daily mean price per zone over the latest staged price of each zone and time.
SELECT bzn, strftime(timezone('UTC', timestamp), '%Y-%m-%d') AS date, avg(price) AS avg_price, count(price) AS n_prices
FROM (
SELECT timestamp, price, unit, bzn, start, "end" FROM (
  SELECT *, row_number() OVER (
    PARTITION BY bzn, timestamp
    ORDER BY loaded_at DESC, request_id DESC, price DESC NULLS LAST, unit ASC NULLS FIRST, start ASC NULLS FIRST, "end" ASC NULLS FIRST) AS rn
  FROM price_staging) WHERE rn = 1
) d WHERE timestamp IS NOT NULL GROUP BY 1, 2
