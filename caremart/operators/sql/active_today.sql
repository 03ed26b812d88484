WITH n AS (
    SELECT COUNT(DISTINCT user_id) AS n FROM audit_logs
    WHERE created_at <= TIMESTAMP '2024-06-30 12:00:00' AND lower(action) LIKE '%login%'
      AND CAST(created_at AS DATE) = DATE '2024-06-30'
), m AS (
    SELECT COUNT(*) AS m FROM users
    WHERE NOT is_deleted AND CAST(last_login AS DATE) = DATE '2024-06-30'
      AND last_login <= TIMESTAMP '2024-06-30 12:00:00'
)
SELECT CAST(CASE WHEN n > 0 THEN n ELSE m END AS BIGINT) AS active_today FROM n, m
