SELECT satisfaction_level, doctor_count, doctor_ratio, consultation_count, avg_consultation_price, dt, (SELECT CAST(COUNT(*) AS BIGINT) FROM satisfaction_mart) AS total
FROM satisfaction_mart ORDER BY doctor_count DESC NULLS LAST, dt DESC, satisfaction_level NULLS FIRST LIMIT 10
