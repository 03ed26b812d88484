-- Exact distinct login users per day over the whole history (what the sketch approximates).
SELECT CAST(created_at AS DATE) AS login_date, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users
FROM audit_logs
WHERE lower(action) LIKE '%login%' AND user_id IS NOT NULL
GROUP BY 1
