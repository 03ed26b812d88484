WITH codes AS (SELECT DISTINCT id AS role_id, unnest(permission_codes) AS code FROM roles),
held AS (
    SELECT l.user_id, list(DISTINCT c.code) AS held
    FROM user_role l JOIN codes c ON c.role_id = l.role_id GROUP BY l.user_id
)
SELECT u.id AS user_id,
       u.is_superuser OR list_has_any(COALESCE(h.held, []), ['admins:manage', 'admins:view'])
           OR list_has_any(COALESCE(h.held, []), ['analysis:export', 'sync:execute']) AS passed,
       CASE WHEN u.is_superuser THEN CAST([] AS VARCHAR[])
            ELSE list_sort(list_filter(['analysis:export', 'sync:execute'],
                                       lambda x: NOT list_contains(COALESCE(h.held, []), x))) END AS missing
FROM users u LEFT JOIN held h ON h.user_id = u.id
