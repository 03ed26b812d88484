WITH clusters AS (
    SELECT * FROM cluster_metrics
    WHERE created_at BETWEEN TIMESTAMP '2024-06-29 12:00:00' AND TIMESTAMP '2024-06-30 12:00:00'
), sources AS (
    SELECT * FROM database_metrics
    WHERE created_at BETWEEN TIMESTAMP '2024-06-29 12:00:00' AND TIMESTAMP '2024-06-30 12:00:00'
), known AS (
    SELECT * FROM users WHERE NOT is_deleted AND date_joined <= TIMESTAMP '2024-06-30 12:00:00'
), means AS (
    SELECT (SELECT AVG(COALESCE(cpu_usage, 0)) FROM clusters) AS cpu,
           (SELECT AVG(COALESCE(memory_percent, 0)) FROM clusters) AS memory,
           (SELECT AVG(COALESCE(memory_percent, 0)) FROM sources) AS other_memory,
           (SELECT AVG(COALESCE(hdfs_percent, 0)) FROM clusters) AS disk
)
SELECT (SELECT COUNT(DISTINCT cluster_id) FROM clusters) AS clusters,
       (SELECT COUNT(DISTINCT datasource_id) FROM sources) AS databases,
       (SELECT COUNT(*) FROM clusters) + (SELECT COUNT(*) FROM sources) AS samples,
       COALESCE(ROUND(cpu, 1), 0) AS avg_cpu,
       COALESCE(ROUND(CASE WHEN memory > 0 THEN memory ELSE other_memory END, 1), 0) AS avg_memory,
       COALESCE(ROUND(disk, 1), 0) AS avg_disk,
       (SELECT COUNT(*) FROM known) AS total_users, (SELECT COUNT(*) FROM known WHERE is_active) AS active_users,
       (SELECT COUNT(*) FROM known
        WHERE last_login BETWEEN TIMESTAMP '2024-06-23 12:00:00' AND TIMESTAMP '2024-06-30 12:00:00') AS recent_users
FROM means
