, busiest AS (
    SELECT city FROM city_mart WHERE dt = (SELECT MAX(dt) FROM city_mart) AND city IS NOT NULL
    ORDER BY doctor_count DESC, city LIMIT 1
)
SELECT city, hospital_count, doctor_count, consultation_count, avg_hospital_level, avg_consultation_price,
       avg_recommendation_star, top_hospital, dt
FROM city_mart WHERE city = (SELECT city FROM busiest) ORDER BY dt DESC LIMIT 1
