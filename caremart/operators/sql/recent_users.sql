WITH newest AS (
    SELECT * FROM users
    WHERE NOT is_deleted AND date_joined BETWEEN TIMESTAMP '2024-06-30 12:00:00' - INTERVAL 7 DAY
                                             AND TIMESTAMP '2024-06-30 12:00:00'
    ORDER BY date_joined DESC, id DESC LIMIT 10
), best AS (
    SELECT user_id, code, name FROM (
        SELECT l.user_id, r.code, r.name,
               ROW_NUMBER() OVER (PARTITION BY l.user_id ORDER BY
                   CASE r.code WHEN 'superadmin' THEN 0 WHEN 'admin' THEN 1 WHEN 'user' THEN 2 WHEN 'guest' THEN 3
                               ELSE 4 END, r.id) AS k
        FROM (SELECT DISTINCT user_id, role_id FROM user_role) l JOIN roles r ON r.id = l.role_id
    ) WHERE k = 1
)
SELECT n.id, n.username, n.email, n.date_joined, COALESCE(b.code, 'guest') AS role_code,
       COALESCE(b.name, '访客') AS role_name
FROM newest n LEFT JOIN best b ON b.user_id = n.id
ORDER BY n.date_joined DESC, n.id DESC
