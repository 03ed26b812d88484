SELECT CAST(COUNT(*) AS BIGINT) AS total, CAST(count_if(status = 'running') AS BIGINT) AS running,
       CAST(count_if(status = 'completed') AS BIGINT) AS completed, CAST(count_if(status = 'failed') AS BIGINT) AS failed,
       COALESCE(((20000 * count_if(status = 'completed') + COUNT(*)) // (2 * COUNT(*))) / 100.0, 0.0) AS success_rate,
       COALESCE(round(AVG(CASE WHEN duration > 0 THEN duration END), 2), 0.0) AS avg_duration
FROM collection_tasks
