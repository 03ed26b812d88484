, per_doctor AS (SELECT doctor_id, COUNT(*) AS n FROM facts GROUP BY doctor_id),
doc AS (SELECT d.*, COALESCE(p.n, 0) AS n FROM sd d LEFT JOIN per_doctor p ON p.doctor_id = d.doctor_id),
hosp AS (
    SELECT h.hospital_id, h.hospital_level, COUNT(d.doctor_id) AS docs, COALESCE(SUM(d.n), 0) AS n,
           SUM(CAST(d.consultation_price AS DOUBLE)) AS ps, COUNT(d.consultation_price) AS pn,
           SUM(CAST(d.recommendation_star AS DOUBLE)) AS ss, COUNT(d.recommendation_star) AS sn
    FROM sh h LEFT JOIN doc d ON d.hospital_id = h.hospital_id
    GROUP BY h.hospital_id, h.hospital_level
)
SELECT hospital_level, CAST(COUNT(*) AS BIGINT) AS hospital_count,
       ((20000 * COUNT(*) + (SELECT COUNT(*) FROM sh)) // (2 * (SELECT COUNT(*) FROM sh))) / 100.0 AS hospital_ratio,
       CAST(SUM(docs) AS BIGINT) AS doctor_count, CAST(SUM(n) AS BIGINT) AS consultation_count,
       SUM(docs) / COUNT(*) AS avg_doctor_per_hospital,
       SUM(ps) / NULLIF(SUM(pn), 0) AS avg_consultation_price, SUM(ss) / NULLIF(SUM(sn), 0) AS avg_recommendation_star,
       (SELECT d FROM snap) AS dt
FROM hosp GROUP BY hospital_level
