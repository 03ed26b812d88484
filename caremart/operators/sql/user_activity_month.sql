SELECT CAST(created_at AS DATE) AS activity_date, COUNT(*) AS login_count, COUNT(DISTINCT user_id) AS active_users
FROM audit_logs
WHERE lower(action) LIKE '%login%' AND created_at <= TIMESTAMP '2024-06-30 12:00:00'
  AND created_at >= TIMESTAMP '2024-06-30' - INTERVAL 364 DAY
GROUP BY 1 ORDER BY 1
