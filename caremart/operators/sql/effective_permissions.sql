WITH codes AS (SELECT DISTINCT id AS role_id, unnest(permission_codes) AS permission_code FROM roles)
SELECT DISTINCT l.user_id, c.permission_code
FROM user_role l JOIN users u ON u.id = l.user_id AND NOT u.is_superuser JOIN codes c ON c.role_id = l.role_id
UNION
SELECT u.id, c.permission_code FROM users u, (SELECT DISTINCT permission_code FROM codes) c WHERE u.is_superuser
