SELECT user_id, role_id, role_code, role_name FROM (
    SELECT l.user_id, r.id AS role_id, r.code AS role_code, r.name AS role_name,
           ROW_NUMBER() OVER (PARTITION BY l.user_id ORDER BY
               CASE r.code WHEN 'superadmin' THEN 0 WHEN 'admin' THEN 1 WHEN 'user' THEN 2 WHEN 'guest' THEN 3
                           ELSE 4 END, r.id) AS k
    FROM (SELECT DISTINCT user_id, role_id FROM user_role) l JOIN roles r ON r.id = l.role_id
) WHERE k = 1
