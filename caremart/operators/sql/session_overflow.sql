SELECT user_id, id AS session_id, CAST(n AS BIGINT) AS active_sessions
FROM (
    SELECT *, COUNT(*) OVER (PARTITION BY user_id) AS n,
           ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY COALESCE(last_active_at, created_at), id) AS r
    FROM device_sessions WHERE is_active
)
WHERE n >= 3 AND r = 1
