WITH c AS (
    SELECT COUNT(DISTINCT CASE WHEN CAST(created_at AS DATE) = DATE '2024-06-30' THEN user_id END) AS t,
           COUNT(DISTINCT CASE WHEN CAST(created_at AS DATE) = DATE '2024-06-29' THEN user_id END) AS y
    FROM audit_logs
    WHERE created_at <= TIMESTAMP '2024-06-30 12:00:00' AND lower(action) = 'login'
)
SELECT CAST(t AS BIGINT) AS today_users, CAST(y AS BIGINT) AS yesterday_users,
       CASE WHEN y > 0 THEN sign(t - y) * ((20000 * abs(t - y) + y) // (2 * y)) / 100.0
            WHEN t > 0 THEN 100.0 ELSE 0.0 END AS change_percent
FROM c
