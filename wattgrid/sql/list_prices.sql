-- Every row of the current price table.
SELECT timestamp, price, unit, bzn, start, "end" FROM price_current
