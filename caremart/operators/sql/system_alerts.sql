SELECT CAST(count_if(COALESCE(lower(status) IN ('failed', 'error'), false)) AS BIGINT) AS system_alerts
FROM audit_logs
WHERE created_at BETWEEN TIMESTAMP '2024-06-30 12:00:00' - INTERVAL 7 DAY AND TIMESTAMP '2024-06-30 12:00:00'
