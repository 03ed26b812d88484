SELECT doctor_title, doctor_count, doctor_ratio, consultation_count, avg_consultation_price, avg_recommendation_star, avg_response_rate, dt, (SELECT CAST(COUNT(*) AS BIGINT) FROM title_mart) AS total
FROM title_mart ORDER BY doctor_count DESC NULLS LAST, dt DESC, doctor_title NULLS FIRST LIMIT 10
