-- Latest staged capacity row per country, decommission flag, year and type.
SELECT year, installed_power, production_type, country, time_step, installation_decommission FROM (
  SELECT *, row_number() OVER (
    PARTITION BY country, installation_decommission, year, production_type
    ORDER BY loaded_at DESC, request_id DESC, installed_power DESC NULLS LAST, time_step ASC NULLS FIRST) AS rn
  FROM capacity_staging) WHERE rn = 1
