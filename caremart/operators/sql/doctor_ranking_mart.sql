, per_doctor AS (SELECT doctor_id, COUNT(*) AS n, AVG(CAST(interactions AS DOUBLE)) AS inter
                 FROM facts GROUP BY doctor_id)
SELECT d.doctor_id, d.doctor_name, d.doctor_title, d.department, h.hospital_name, h.city,
       CAST(COALESCE(p.n, 0) AS BIGINT) AS consultation_count,
       CAST(d.consultation_price AS DOUBLE) AS consultation_price,
       CAST(d.recommendation_star AS DOUBLE) AS recommendation_star,
       CAST(d.doctor_response_rate AS DOUBLE) AS doctor_response_rate,
       p.inter AS avg_interactions, d.dt
FROM sd d
LEFT JOIN sh h ON h.hospital_id = d.hospital_id
LEFT JOIN per_doctor p ON p.doctor_id = d.doctor_id
