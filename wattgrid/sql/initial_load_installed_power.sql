-- First capacity table: latest staged row per year and type.
SELECT year, installed_power, production_type, country, time_step, installation_decommission FROM (
  SELECT *, row_number() OVER (
    PARTITION BY year, production_type
    ORDER BY loaded_at DESC, request_id DESC, installed_power DESC NULLS LAST, country ASC NULLS FIRST, time_step ASC NULLS FIRST, installation_decommission ASC NULLS FIRST) AS rn
  FROM capacity_staging) WHERE rn = 1
