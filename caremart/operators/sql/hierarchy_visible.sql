WITH RECURSIVE links AS (SELECT DISTINCT user_id, role_id FROM user_role),
role_menus AS (SELECT DISTINCT id AS role_id, unnest(menu_ids) AS menu_id FROM roles WHERE is_active),
active AS (SELECT id, parent_id, permission_code FROM menus WHERE is_active),
by_role AS (
    SELECT DISTINCT l.user_id, rm.menu_id
    FROM links l JOIN role_menus rm ON rm.role_id = l.role_id JOIN active a ON a.id = rm.menu_id
),
role_codes AS (SELECT DISTINCT id AS role_id, unnest(permission_codes) AS code FROM roles),
codes AS (SELECT DISTINCT l.user_id, c.code FROM links l JOIN role_codes c ON c.role_id = l.role_id),
by_code AS (
    SELECT DISTINCT c.user_id, a.id AS menu_id FROM codes c JOIN active a ON a.permission_code = c.code
    WHERE c.user_id NOT IN (SELECT user_id FROM by_role)
),
normal AS (
    SELECT g.user_id, g.menu_id FROM (SELECT * FROM by_role UNION SELECT * FROM by_code) g
    JOIN users u ON u.id = g.user_id AND NOT u.is_superuser
),
up(user_id, menu_id) AS (
    SELECT user_id, menu_id FROM normal
    UNION
    SELECT v.user_id, p.id FROM up v JOIN menus m ON m.id = v.menu_id JOIN active p ON p.id = m.parent_id
)
SELECT user_id, menu_id FROM up
UNION
SELECT u.id, a.id FROM users u, active a WHERE u.is_superuser
