SELECT hospital_level, hospital_count, hospital_ratio, doctor_count, consultation_count, avg_doctor_per_hospital, avg_consultation_price, avg_recommendation_star, dt, (SELECT CAST(COUNT(*) AS BIGINT) FROM level_mart) AS total
FROM level_mart ORDER BY hospital_count DESC NULLS LAST, dt DESC, hospital_level NULLS FIRST LIMIT 10
