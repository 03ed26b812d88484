SELECT u.id AS user_id, r.role_id
FROM users u
JOIN (SELECT code, MIN(id) AS role_id FROM roles GROUP BY code) r
  ON r.code = CASE WHEN u.is_superuser THEN 'superadmin' WHEN u.is_staff THEN 'admin' ELSE 'user' END
WHERE u.id NOT IN (SELECT user_id FROM user_role)
