SELECT CAST(created_at AS DATE) AS login_date, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users
FROM audit_logs
WHERE created_at <= TIMESTAMP '2024-06-30 12:00:00' AND lower(action) LIKE '%login%' AND user_id IS NOT NULL
  AND CAST(created_at AS DATE) >= DATE '2024-06-30' - INTERVAL 13 DAY
GROUP BY 1
