, per_doctor AS (SELECT snap, doctor_id, COUNT(*) AS n, AVG(CAST(interactions AS DOUBLE)) AS inter
                 FROM facts GROUP BY snap, doctor_id),
dmart AS (
    SELECT d.doctor_id, d.doctor_name, d.doctor_title, d.department, h.hospital_name, h.city,
           CAST(COALESCE(p.n, 0) AS BIGINT) AS consultation_count,
           CAST(d.consultation_price AS DOUBLE) AS consultation_price,
           CAST(d.recommendation_star AS DOUBLE) AS recommendation_star,
           CAST(d.doctor_response_rate AS DOUBLE) AS doctor_response_rate, p.inter AS avg_interactions, d.dt
    FROM (SELECT DISTINCT * FROM doctors) d
    LEFT JOIN hospitals h ON h.dt = d.dt AND h.hospital_id = d.hospital_id
    LEFT JOIN per_doctor p ON p.snap = d.dt AND p.doctor_id = d.doctor_id
)
SELECT doctor_id, doctor_name, doctor_title, department, hospital_name, city, consultation_count, consultation_price,
       recommendation_star, doctor_response_rate, avg_interactions,
       CAST(ROW_NUMBER() OVER (ORDER BY consultation_count DESC NULLS LAST, dt DESC, doctor_id) AS BIGINT) AS rank,
       'consultation' AS rank_type, dt, (SELECT CAST(COUNT(*) AS BIGINT) FROM dmart) AS total
FROM dmart QUALIFY (rank - 1) // 10 = (total - 1) // 10 ORDER BY rank
