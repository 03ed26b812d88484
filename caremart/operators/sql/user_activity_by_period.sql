WITH kept AS (
    SELECT * FROM audit_logs
    WHERE created_at BETWEEN TIMESTAMP '2024-06-30 12:00:00' - INTERVAL 30 DAY AND TIMESTAMP '2024-06-30 12:00:00'
      AND lower(action) LIKE '%login%'
), agg AS (
    SELECT strftime(CAST(date_trunc('week', CAST(created_at AS DATE)) AS DATE), '%Y-%m-%d') AS period,
           CAST(COUNT(*) AS BIGINT) AS login_count, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS active_users
    FROM kept GROUP BY 1
)
SELECT * FROM (SELECT * FROM agg ORDER BY period DESC LIMIT 30) ORDER BY period
