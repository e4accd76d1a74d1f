-- Mean price and count of prices per zone and UTC day.
SELECT bzn, strftime(timezone('UTC', timestamp), '%Y-%m-%d') AS date, avg(price) AS avg_price,
       count(price) AS n_prices
FROM price_current GROUP BY 1, 2
