-- Monthly mean output against the latest installed capacity known for the month's year.
WITH monthly AS (
  SELECT country, production_type, strftime(timezone('UTC', timestamp), '%Y-%m') AS month, avg(value) AS avg_power
  FROM power_current WHERE timestamp IS NOT NULL GROUP BY ALL
), joined AS (
  SELECT m.*, c.year AS capacity_year, c.installed_power
  FROM monthly m JOIN capacity_current c ON m.country = c.country AND m.production_type = c.production_type
   AND c.installation_decommission = 'false' AND c.installed_power IS NOT NULL AND c.year <= CAST(m.month[1:4] AS INTEGER)
  QUALIFY row_number() OVER (PARTITION BY m.country, m.production_type, month ORDER BY c.year DESC, c.installed_power DESC) = 1
)
SELECT *, avg_power / nullif(1000 * installed_power, 0) AS capacity_factor FROM joined
