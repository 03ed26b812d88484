, per_doctor AS (SELECT doctor_id, COUNT(*) AS n FROM facts GROUP BY doctor_id),
doc AS (
    SELECT d.*, COALESCE(p.n, 0) AS n,
           CASE WHEN d.consultation_price >= 500 THEN '500元以上' WHEN d.consultation_price >= 300 THEN '300-500元'
                WHEN d.consultation_price >= 200 THEN '200-300元' WHEN d.consultation_price >= 100 THEN '100-200元'
                WHEN d.consultation_price >= 50 THEN '50-100元' ELSE '0-50元' END AS price_range
    FROM sd d LEFT JOIN per_doctor p ON p.doctor_id = d.doctor_id
    WHERE d.consultation_price IS NOT NULL
)
SELECT price_range, CAST(COUNT(*) AS BIGINT) AS doctor_count,
       ((20000 * COUNT(*) + (SELECT COUNT(*) FROM doc)) // (2 * (SELECT COUNT(*) FROM doc))) / 100.0 AS doctor_ratio,
       CAST(SUM(n) AS BIGINT) AS consultation_count,
       AVG(CAST(recommendation_star AS DOUBLE)) AS avg_recommendation_star,
       AVG(CAST(doctor_response_rate AS DOUBLE)) AS avg_response_rate, (SELECT d FROM snap) AS dt
FROM doc GROUP BY price_range
