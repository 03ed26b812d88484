SELECT price_range, doctor_count, doctor_ratio, consultation_count, avg_recommendation_star, avg_response_rate, dt, (SELECT CAST(COUNT(*) AS BIGINT) FROM price_mart) AS total
FROM price_mart ORDER BY doctor_count DESC NULLS LAST, dt DESC, price_range NULLS FIRST LIMIT 10
