WITH kept AS (
    SELECT * FROM datasource_usage
    WHERE created_at BETWEEN TIMESTAMP '2024-06-30 12:00:00' - INTERVAL 7 DAY AND TIMESTAMP '2024-06-30 12:00:00'
), per AS (
    SELECT operation_type, COUNT(*) AS total, count_if(success) AS success,
           COALESCE(SUM(COALESCE(duration, 0)), 0) AS total_duration
    FROM kept GROUP BY operation_type
    UNION ALL
    SELECT NULL, COUNT(*), count_if(success), COALESCE(SUM(COALESCE(duration, 0)), 0) FROM kept
)
SELECT operation_type, CAST(total AS BIGINT) AS total, CAST(success AS BIGINT) AS success,
       CAST(total - success AS BIGINT) AS failure, CAST(total_duration AS BIGINT) AS total_duration,
       CASE WHEN total > 0 THEN total_duration / total ELSE 0.0 END AS avg_duration,
       CASE WHEN total > 0 THEN success / total ELSE 0.0 END AS success_rate
FROM per
