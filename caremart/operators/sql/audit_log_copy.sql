SELECT * FROM audit_logs
