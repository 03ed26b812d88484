, per_doctor AS (SELECT doctor_id, COUNT(*) AS n FROM facts GROUP BY doctor_id),
doc AS (SELECT d.*, COALESCE(p.n, 0) AS n FROM sd d LEFT JOIN per_doctor p ON p.doctor_id = d.doctor_id)
SELECT doctor_title, CAST(COUNT(*) AS BIGINT) AS doctor_count,
       ((20000 * COUNT(*) + (SELECT COUNT(*) FROM sd)) // (2 * (SELECT COUNT(*) FROM sd))) / 100.0 AS doctor_ratio,
       CAST(SUM(n) AS BIGINT) AS consultation_count,
       AVG(CAST(consultation_price AS DOUBLE)) AS avg_consultation_price,
       AVG(CAST(recommendation_star AS DOUBLE)) AS avg_recommendation_star,
       AVG(CAST(doctor_response_rate AS DOUBLE)) AS avg_response_rate, (SELECT d FROM snap) AS dt
FROM doc GROUP BY doctor_title
