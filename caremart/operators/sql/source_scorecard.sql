SELECT d.id AS datasource_id, d.name, d.type,
       (SELECT COUNT(*) FROM datasource_usage u WHERE u.datasource_id = d.id
        AND u.created_at BETWEEN TIMESTAMP '2024-06-23 12:00:00' AND TIMESTAMP '2024-06-30 12:00:00') AS operations,
       COALESCE((SELECT AVG(CAST(success AS INT)) FROM datasource_usage u WHERE u.datasource_id = d.id
        AND u.created_at BETWEEN TIMESTAMP '2024-06-23 12:00:00' AND TIMESTAMP '2024-06-30 12:00:00'), 0.0) AS success_rate,
       COALESCE((SELECT AVG(COALESCE(duration, 0)) FROM datasource_usage u WHERE u.datasource_id = d.id
        AND u.created_at BETWEEN TIMESTAMP '2024-06-23 12:00:00' AND TIMESTAMP '2024-06-30 12:00:00'), 0.0) AS avg_duration,
       (SELECT MAX(created_at) FROM datasource_usage u WHERE u.datasource_id = d.id
        AND u.created_at <= TIMESTAMP '2024-06-30 12:00:00') AS last_used,
       m.memory_percent
FROM datasources d
LEFT JOIN (SELECT * FROM database_metrics WHERE timestamp <= TIMESTAMP '2024-06-30 12:00:00'
           QUALIFY ROW_NUMBER() OVER (PARTITION BY datasource_id ORDER BY timestamp DESC, id DESC) = 1) m
    ON m.datasource_id = d.id
WHERE d.is_active
