-- Latest fetch and latest staging load per dataset and country or zone.
SELECT dataset, scope, max(fetched_at) AS latest_fetched_at, max(loaded_at) AS latest_loaded_at FROM (
  SELECT 'public_power' AS dataset, country AS scope, fetched_at, NULL::TIMESTAMPTZ AS loaded_at FROM power_responses
  UNION ALL SELECT 'public_power', country, NULL, loaded_at FROM power_staging
  UNION ALL SELECT 'price', bzn, fetched_at, NULL FROM price_responses
  UNION ALL SELECT 'price', bzn, NULL, loaded_at FROM price_staging
  UNION ALL SELECT 'installed_power', country, fetched_at, NULL FROM capacity_responses
  UNION ALL SELECT 'installed_power', country, NULL, loaded_at FROM capacity_staging
) GROUP BY ALL
