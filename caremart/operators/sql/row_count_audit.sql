WITH c AS (
    SELECT 'hospitals' AS table_name, COUNT(*) AS row_count FROM hospitals
    UNION ALL SELECT 'doctors', COUNT(*) FROM doctors
    UNION ALL SELECT 'consultations', COUNT(*) FROM consultations
    UNION ALL SELECT 'users', COUNT(*) FROM users
    UNION ALL SELECT 'user_role', COUNT(*) FROM user_role
    UNION ALL SELECT 'roles', COUNT(*) FROM roles
    UNION ALL SELECT 'menus', COUNT(*) FROM menus
    UNION ALL SELECT 'audit_logs', COUNT(*) FROM audit_logs
    UNION ALL SELECT 'device_sessions', COUNT(*) FROM device_sessions
    UNION ALL SELECT 'datasource_usage', COUNT(*) FROM datasource_usage
    UNION ALL SELECT 'cluster_metrics', COUNT(*) FROM cluster_metrics
    UNION ALL SELECT 'collection_executions', COUNT(*) FROM collection_executions
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM c
UNION ALL SELECT NULL, CAST(SUM(row_count) AS BIGINT) FROM c
