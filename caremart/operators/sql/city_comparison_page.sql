SELECT city, hospital_count, doctor_count, consultation_count, avg_hospital_level, avg_consultation_price,
       avg_recommendation_star, top_hospital,
       CAST(ROW_NUMBER() OVER (ORDER BY doctor_count DESC NULLS LAST, dt DESC, city NULLS FIRST) AS BIGINT) AS rank, dt,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM city_mart) AS total
FROM city_mart ORDER BY rank LIMIT 50
