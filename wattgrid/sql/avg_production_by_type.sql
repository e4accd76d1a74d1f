-- Mean production value per production type.
SELECT production_type, avg(value) AS average_value FROM power_current GROUP BY 1
