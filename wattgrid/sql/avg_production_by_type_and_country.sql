-- Mean production value per country and production type.
SELECT country, production_type, avg(value) AS average_value FROM power_current GROUP BY 1, 2
