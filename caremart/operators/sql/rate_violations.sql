SELECT a.id, a.ip_address, a.created_at, CAST(COUNT(*) AS BIGINT) AS request_count, COUNT(*) > 100 AS flagged
FROM audit_logs a JOIN audit_logs b
  ON b.ip_address = a.ip_address AND b.created_at <= a.created_at
 AND b.created_at > a.created_at - INTERVAL 60 SECOND
GROUP BY a.id, a.ip_address, a.created_at
