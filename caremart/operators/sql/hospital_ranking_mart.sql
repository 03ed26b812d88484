, per_doctor AS (SELECT doctor_id, COUNT(*) AS n FROM facts GROUP BY doctor_id)
SELECT h.hospital_id, h.hospital_name, h.hospital_level, h.city,
       CAST(COUNT(d.doctor_id) AS BIGINT) AS doctor_count,
       CAST(COALESCE(SUM(p.n), 0) AS BIGINT) AS consultation_count,
       AVG(CAST(d.consultation_price AS DOUBLE)) AS avg_consultation_price,
       AVG(CAST(d.recommendation_star AS DOUBLE)) AS avg_recommendation_star,
       CAST(ROW_NUMBER() OVER (ORDER BY COALESCE(SUM(p.n), 0) DESC, h.hospital_id) AS BIGINT) AS ranking,
       h.dt
FROM sh h
LEFT JOIN sd d ON d.hospital_id = h.hospital_id
LEFT JOIN per_doctor p ON p.doctor_id = d.doctor_id
GROUP BY h.hospital_id, h.hospital_name, h.hospital_level, h.city, h.dt
