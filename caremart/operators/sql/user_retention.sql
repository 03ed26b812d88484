WITH joined AS (
    SELECT id, CAST(date_trunc('week', date_joined) AS DATE) AS cohort
    FROM users WHERE NOT is_deleted AND date_joined <= TIMESTAMP '2024-06-30 12:00:00'
),
cohorts AS (SELECT cohort, COUNT(*) AS users FROM joined GROUP BY cohort),
weeks AS (
    SELECT cohort, users, CAST(unnest(range(0, 1 + CAST(date_diff('day', cohort, DATE '2024-06-24') / 7 AS BIGINT))) AS INTEGER) AS number
    FROM cohorts
),
logins AS (
    SELECT DISTINCT j.cohort, a.user_id, date_diff('day', j.cohort, CAST(date_trunc('week', a.created_at) AS DATE)) // 7 AS number
    FROM audit_logs a JOIN joined j ON j.id = a.user_id
    WHERE lower(a.action) LIKE '%login%' AND a.created_at <= TIMESTAMP '2024-06-30 12:00:00'
)
SELECT w.cohort, w.number, w.users, COUNT(l.user_id), 100.0 * COUNT(l.user_id) / w.users
FROM weeks w LEFT JOIN logins l ON l.cohort = w.cohort AND l.number = w.number
GROUP BY w.cohort, w.number, w.users
