WITH newest AS (
    SELECT * FROM collection_executions
    QUALIFY ROW_NUMBER() OVER (PARTITION BY task_id ORDER BY created_at DESC, id DESC) = 1
)
SELECT t.id AS task_id, t.name AS task_name, t.status AS task_status, t.source_id, s.name AS source_name,
       s.type AS source_type, e.id AS execution_id, e.status AS execution_status, e.start_time, e.end_time,
       e.total_records, e.success_records, e.failed_records, e.error_message
FROM collection_tasks t
LEFT JOIN collection_sources s ON s.id = t.source_id
LEFT JOIN newest e ON e.task_id = t.id
