SELECT id,
       CASE WHEN phone IS NULL THEN '' WHEN length(phone) <= 3 THEN repeat('*', length(phone))
            ELSE substr(phone, 1, 3) || repeat('*', length(phone) - 3) END AS phone,
       CASE WHEN email IS NULL THEN '' WHEN length(email) <= 3 THEN repeat('*', length(email))
            ELSE substr(email, 1, 3) || repeat('*', length(email) - 3) END AS email
FROM users
