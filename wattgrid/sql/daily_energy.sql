-- MWh per country, type and UTC day; each value holds until the next one, split at midnight.
WITH instants AS (
  SELECT country, production_type, epoch_us(timestamp) AS t, avg(value) AS value FROM power_current
  WHERE timestamp IS NOT NULL AND production_type IS DISTINCT FROM 'renewable share of load' GROUP BY ALL
), spans AS (
  SELECT *, lead(t) OVER w - t AS ahead, t - lag(t) OVER w AS behind FROM instants
  WINDOW w AS (PARTITION BY country, production_type ORDER BY t)
), held AS (
  SELECT country, production_type, value, t, t + 60000000 * CASE WHEN ahead <= 3600000000 THEN ahead / 60000000
    WHEN behind <= 3600000000 THEN behind / 60000000 ELSE 15 END AS until
  FROM spans WHERE value IS NOT NULL
), days AS (
  SELECT *, unnest([t // 86400000000, t // 86400000000 + 1]) AS day FROM held
), parts AS (
  SELECT *, (least(until, (day + 1) * 86400000000) - greatest(t, day * 86400000000)) / 3600000000 AS h FROM days
)
SELECT country, production_type, strftime(DATE '1970-01-01' + CAST(day AS INTEGER), '%Y-%m-%d') AS date,
       sum(value * h) AS energy_mwh, sum(h) AS hours
FROM parts WHERE h > 0 GROUP BY 1, 2, 3
