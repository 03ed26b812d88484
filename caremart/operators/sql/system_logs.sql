WITH top AS (
    SELECT * FROM audit_logs WHERE created_at <= TIMESTAMP '2024-06-30 12:00:00'
    ORDER BY created_at DESC, id DESC LIMIT 20
), aged AS (
    SELECT *, (epoch_us(TIMESTAMP '2024-06-30 12:00:00') - epoch_us(created_at)) // 1000000 AS s FROM top
)
SELECT id, CASE WHEN username IS NULL OR username = '' THEN '系统' ELSE username END AS "user",
       action AS description,
       CASE WHEN ip_address IS NULL OR ip_address = '' THEN '未知' ELSE ip_address END AS ip,
       CASE WHEN status IS NULL OR status = '' THEN 'info' ELSE status END AS status, created_at,
       CASE WHEN s // 86400 > 0 THEN CAST(s // 86400 AS VARCHAR) || '天前'
            WHEN s // 3600 > 0 THEN CAST(s // 3600 AS VARCHAR) || '小时前'
            ELSE CAST(greatest(1, s // 60) AS VARCHAR) || '分钟前' END AS age
FROM aged ORDER BY created_at DESC, id DESC
