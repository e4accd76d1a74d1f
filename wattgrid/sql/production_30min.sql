-- Mean production per epoch-aligned 30-minute interval and production type.
SELECT to_timestamp(floor(epoch(timestamp) / 1800) * 1800) AS interval_start, production_type,
       avg(value) AS avg_production
FROM power_current WHERE timestamp IS NOT NULL GROUP BY 1, 2
