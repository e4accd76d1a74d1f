-- Total installed capacity per year, ascending.
SELECT year, sum(installed_power) AS total_power FROM capacity_current GROUP BY 1 ORDER BY 1
