WITH n AS (
    SELECT COUNT(DISTINCT user_id) AS n FROM device_sessions
    WHERE is_active AND created_at <= TIMESTAMP '2024-06-30 12:00:00'
      AND (expired_at IS NULL OR expired_at > TIMESTAMP '2024-06-30 12:00:00')
), m AS (
    SELECT COUNT(DISTINCT user_id) AS m FROM audit_logs
    WHERE lower(action) LIKE '%login%' AND created_at <= TIMESTAMP '2024-06-30 12:00:00'
      AND created_at > TIMESTAMP '2024-06-30 12:00:00' - INTERVAL 45 MINUTE
)
SELECT CAST(CASE WHEN n > 0 THEN n ELSE m END AS BIGINT) AS online_users FROM n, m
