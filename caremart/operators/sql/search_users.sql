WITH m AS (
    SELECT * FROM users
    WHERE NOT is_deleted AND (lower(username) LIKE '%river%' OR lower(phone) LIKE '%river%' OR lower(email) LIKE '%river%')
)
SELECT id, username, email, phone, is_active, (SELECT CAST(COUNT(*) AS BIGINT) FROM m) AS total
FROM m ORDER BY id LIMIT 10
