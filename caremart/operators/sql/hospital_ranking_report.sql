, per_doctor AS (SELECT snap, doctor_id, COUNT(*) AS n FROM facts GROUP BY snap, doctor_id),
hmart AS (
    SELECT h.hospital_id, h.hospital_name, h.hospital_level, h.city,
           COUNT(d.doctor_id) AS doctor_count, COALESCE(SUM(p.n), 0) AS consultation_count,
           AVG(CAST(d.consultation_price AS DOUBLE)) AS avg_consultation_price,
           AVG(CAST(d.recommendation_star AS DOUBLE)) AS avg_recommendation_star,
           ROW_NUMBER() OVER (PARTITION BY h.dt ORDER BY COALESCE(SUM(p.n), 0) DESC, h.hospital_id) AS ranking,
           h.dt
    FROM hospitals h JOIN snaps s ON s.snap = h.dt
    LEFT JOIN (SELECT DISTINCT * FROM doctors) d ON d.dt = h.dt AND d.hospital_id = h.hospital_id
    LEFT JOIN per_doctor p ON p.snap = d.dt AND p.doctor_id = d.doctor_id
    GROUP BY h.hospital_id, h.hospital_name, h.hospital_level, h.city, h.dt
),
ordered AS (
    SELECT *, ROW_NUMBER() OVER (ORDER BY consultation_count DESC NULLS LAST, dt DESC, hospital_id) AS pos FROM hmart
)
SELECT hospital_id, hospital_name, hospital_level, city, CAST(doctor_count AS BIGINT) AS doctor_count,
       CAST(consultation_count AS BIGINT) AS consultation_count, avg_consultation_price, avg_recommendation_star,
       CAST(CASE WHEN ranking IS NULL OR ranking = 0 THEN pos ELSE ranking END AS BIGINT) AS rank, dt,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM hmart) AS total
FROM ordered ORDER BY pos LIMIT 10
