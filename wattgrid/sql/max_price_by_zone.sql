-- Highest price per bidding zone.
SELECT bzn, max(price) AS max_price FROM price_current GROUP BY 1
