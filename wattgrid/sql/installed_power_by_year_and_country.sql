-- Installed capacity without decommissioning per country and year, sorted.
SELECT country, year, sum(installed_power) AS total_power
FROM capacity_current WHERE installation_decommission = 'false'
GROUP BY 1, 2 ORDER BY country NULLS FIRST, year
