-- Highest price over all zones.
SELECT max(price) AS max_price FROM price_current
