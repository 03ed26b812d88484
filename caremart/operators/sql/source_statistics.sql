SELECT COUNT(*) AS total, COUNT(*) FILTER (is_connected) AS online,
       COUNT(*) - COUNT(*) FILTER (is_connected) AS offline, COUNT(*) FILTER (is_default) AS default_count,
       AVG(NULLIF(latency, 0)) AS avg_latency, COUNT(*) FILTER (health = 'healthy') AS healthy,
       COUNT(*) FILTER (health = 'unhealthy') AS unhealthy, COUNT(*) FILTER (health = 'inactive') AS inactive
FROM datasources WHERE is_active
