SELECT CAST(COUNT(*) AS BIGINT) AS total_users, CAST(count_if(COALESCE(is_active, false)) AS BIGINT) AS active_users,
       CAST(count_if(COALESCE(last_login BETWEEN TIMESTAMP '2024-06-30 12:00:00' - INTERVAL 7 DAY
                                    AND TIMESTAMP '2024-06-30 12:00:00', false)) AS BIGINT) AS recent_users
FROM users
WHERE NOT is_deleted AND date_joined <= TIMESTAMP '2024-06-30 12:00:00'
