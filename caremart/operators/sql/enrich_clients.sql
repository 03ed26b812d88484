WITH a AS (
    SELECT id, user_agent AS ua,
           CASE WHEN ip_address IS NULL THEN NULL ELSE trim(split_part(ip_address, ',', 1)) END AS client_ip
    FROM audit_logs
)
SELECT id,
       CASE WHEN ua IS NULL OR ua = '' THEN 'unknown' WHEN contains(ua, 'Chrome') THEN 'Chrome'
            WHEN contains(ua, 'Firefox') THEN 'Firefox' WHEN contains(ua, 'Safari') THEN 'Safari'
            WHEN contains(ua, 'Edge') THEN 'Edge' ELSE 'Unknown' END AS browser,
       CASE WHEN ua IS NULL OR ua = '' THEN 'unknown' WHEN contains(ua, 'Windows') THEN 'Windows'
            WHEN contains(ua, 'Mac') THEN 'macOS' WHEN contains(ua, 'Linux') THEN 'Linux'
            WHEN contains(ua, 'Android') THEN 'Android' WHEN contains(ua, 'iPhone') THEN 'iOS'
            ELSE 'Unknown' END AS os,
       CASE WHEN ua IS NULL OR ua = '' THEN 'unknown'
            WHEN contains(ua, 'Mobile') OR contains(ua, 'Android') OR contains(ua, 'iPhone') THEN 'Mobile'
            ELSE 'Desktop' END AS device,
       client_ip,
       CASE WHEN client_ip IS NULL OR client_ip = '' OR client_ip IN ('127.0.0.1', '::1', 'localhost') THEN '本地'
            ELSE '未知地区' END AS location
FROM a
