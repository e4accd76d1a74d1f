-- Runs of half-hours below half of the median of the same time of day and calendar month.
WITH intervals AS (
  SELECT country, production_type, floor(epoch(timestamp) / 1800)::BIGINT AS k, avg(value) AS output FROM power_current
  WHERE timestamp IS NOT NULL AND country IS NOT NULL AND NOT regexp_matches(lower(production_type), 'load|consumption|trading')
  GROUP BY ALL HAVING avg(value) IS NOT NULL
), usual AS (
  SELECT country, production_type, month(to_timestamp(k * 1800)) AS m, k % 48 AS slot, median(output) AS expected
  FROM intervals GROUP BY ALL
), low AS (
  SELECT i.*, expected, k - row_number() OVER (PARTITION BY i.country, i.production_type ORDER BY k) AS run
  FROM intervals i JOIN usual u ON i.country = u.country AND i.production_type = u.production_type
   AND month(to_timestamp(k * 1800)) = m AND k % 48 = slot
  WHERE expected > 0 AND output < expected / 2
)
SELECT country, production_type, to_timestamp(min(k) * 1800) AS outage_start, to_timestamp(max(k) * 1800 + 1800) AS outage_end,
       count(*) AS n_intervals, sum((expected - output) / 2) AS lost_mwh
FROM low GROUP BY country, production_type, run
