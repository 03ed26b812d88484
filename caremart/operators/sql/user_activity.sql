-- Daily login rows and distinct login users over the 30 days ending 2024-06-30 (week period).
SELECT CAST(created_at AS DATE) AS activity_date, CAST(COUNT(*) AS BIGINT) AS login_count,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS active_users
FROM audit_logs
WHERE created_at <= TIMESTAMP '2024-06-30 12:00:00' AND lower(action) LIKE '%login%'
  AND CAST(created_at AS DATE) BETWEEN DATE '2024-06-30' - INTERVAL 29 DAY AND DATE '2024-06-30'
GROUP BY 1
