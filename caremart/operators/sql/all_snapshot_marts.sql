-- Shared prefix for pages over every snapshot of the doctor-, hospital- and disease-level marts.
WITH snaps AS (SELECT DISTINCT dt AS snap FROM doctors),
members AS (SELECT DISTINCT dt AS snap, doctor_id FROM doctors),
once AS (
    SELECT DISTINCT consultation_id, doctor_id, consultation_date, consultation_method, disease_name,
           disease_category, patient_gender, interactions, dt
    FROM consultations
),
facts AS (
    SELECT s.snap, o.* FROM once o JOIN snaps s ON o.dt <= s.snap
    JOIN members m ON m.snap = s.snap AND m.doctor_id = o.doctor_id
),
per_doctor AS (SELECT snap, doctor_id, COUNT(*) AS n FROM facts GROUP BY snap, doctor_id),
doc AS (
    SELECT d.*, d.dt AS snap, COALESCE(p.n, 0) AS n
    FROM (SELECT DISTINCT * FROM doctors) d LEFT JOIN per_doctor p ON p.snap = d.dt AND p.doctor_id = d.doctor_id
),
hos AS (SELECT h.*, h.dt AS snap FROM hospitals h JOIN snaps s ON s.snap = h.dt),
hosp AS (
    SELECT h.snap, h.hospital_id, h.hospital_name, h.hospital_level, h.city,
           CASE WHEN h.hospital_level IN ('三级甲等', '三级乙等', '三级丙等') THEN 3
                WHEN h.hospital_level IN ('二级甲等', '二级乙等', '二级丙等') THEN 2
                WHEN h.hospital_level = '一级医院' THEN 1 END AS tier,
           COUNT(d.doctor_id) AS docs, COALESCE(SUM(d.n), 0) AS n,
           SUM(CAST(d.consultation_price AS DOUBLE)) AS ps, COUNT(d.consultation_price) AS pn,
           SUM(CAST(d.recommendation_star AS DOUBLE)) AS ss, COUNT(d.recommendation_star) AS sn
    FROM hos h LEFT JOIN doc d ON d.snap = h.snap AND d.hospital_id = h.hospital_id
    GROUP BY h.snap, h.hospital_id, h.hospital_name, h.hospital_level, h.city
),
disease_mart AS (
    SELECT p.*, b.dep AS department,
           ((20000 * CAST(p.cnt AS BIGINT) + t.total) // (2 * t.total)) / 100.0 AS consultation_ratio,
           ROW_NUMBER() OVER (PARTITION BY p.snap ORDER BY p.cnt DESC, p.disease_name,
                              p.disease_category NULLS FIRST) AS ranking
    FROM (
        SELECT f.snap, f.disease_name, f.disease_category, COUNT(*) AS cnt, COUNT(DISTINCT f.doctor_id) AS docs,
               COUNT(DISTINCT d.hospital_id) AS hosps
        FROM facts f JOIN doc d ON d.snap = f.snap AND d.doctor_id = f.doctor_id
        WHERE f.disease_name IS NOT NULL GROUP BY f.snap, f.disease_name, f.disease_category
    ) p
    JOIN (SELECT snap, COUNT(*) AS total FROM facts WHERE disease_name IS NOT NULL GROUP BY snap) t ON t.snap = p.snap
    LEFT JOIN (
        SELECT f.snap, f.disease_name, f.disease_category, d.department AS dep,
               ROW_NUMBER() OVER (PARTITION BY f.snap, f.disease_name, f.disease_category
                                  ORDER BY COUNT(*) DESC, d.department) AS r
        FROM facts f JOIN doc d ON d.snap = f.snap AND d.doctor_id = f.doctor_id
        WHERE f.disease_name IS NOT NULL AND d.department IS NOT NULL
        GROUP BY f.snap, f.disease_name, f.disease_category, d.department
    ) b ON b.snap = p.snap AND b.disease_name = p.disease_name
       AND b.disease_category IS NOT DISTINCT FROM p.disease_category AND b.r = 1
),
city_mart AS (
    SELECT h.snap AS dt, h.city, CAST(COUNT(*) AS BIGINT) AS hospital_count, CAST(SUM(docs) AS BIGINT) AS doctor_count,
           CAST(SUM(h.n) AS BIGINT) AS consultation_count, AVG(CAST(tier AS DOUBLE)) AS avg_hospital_level,
           SUM(ps) / NULLIF(SUM(pn), 0) AS avg_consultation_price, SUM(ss) / NULLIF(SUM(sn), 0) AS avg_recommendation_star,
           MAX(t.hospital_name) AS top_hospital
    FROM hosp h LEFT JOIN (
        SELECT snap, city, hospital_name, ROW_NUMBER() OVER (PARTITION BY snap, city ORDER BY SUM(n) DESC, hospital_name) AS r
        FROM hosp GROUP BY snap, city, hospital_name
    ) t ON t.snap = h.snap AND t.city IS NOT DISTINCT FROM h.city AND t.r = 1
    GROUP BY h.snap, h.city
),
level_mart AS (
    SELECT h.snap AS dt, hospital_level, CAST(COUNT(*) AS BIGINT) AS hospital_count,
           ((20000 * COUNT(*) + MAX(t.total)) // (2 * MAX(t.total))) / 100.0 AS hospital_ratio,
           CAST(SUM(docs) AS BIGINT) AS doctor_count, CAST(SUM(n) AS BIGINT) AS consultation_count,
           SUM(docs) / COUNT(*) AS avg_doctor_per_hospital, SUM(ps) / NULLIF(SUM(pn), 0) AS avg_consultation_price,
           SUM(ss) / NULLIF(SUM(sn), 0) AS avg_recommendation_star
    FROM hosp h JOIN (SELECT snap, COUNT(*) AS total FROM hos GROUP BY snap) t ON t.snap = h.snap
    GROUP BY h.snap, hospital_level
),
title_mart AS (
    SELECT d.snap AS dt, doctor_title, CAST(COUNT(*) AS BIGINT) AS doctor_count,
           ((20000 * COUNT(*) + MAX(t.total)) // (2 * MAX(t.total))) / 100.0 AS doctor_ratio,
           CAST(SUM(n) AS BIGINT) AS consultation_count, AVG(CAST(consultation_price AS DOUBLE)) AS avg_consultation_price,
           AVG(CAST(recommendation_star AS DOUBLE)) AS avg_recommendation_star,
           AVG(CAST(doctor_response_rate AS DOUBLE)) AS avg_response_rate
    FROM doc d JOIN (SELECT snap, COUNT(*) AS total FROM doc GROUP BY snap) t ON t.snap = d.snap
    GROUP BY d.snap, doctor_title
),
priced AS (
    SELECT *, CASE WHEN consultation_price >= 500 THEN '500元以上' WHEN consultation_price >= 300 THEN '300-500元'
                   WHEN consultation_price >= 200 THEN '200-300元' WHEN consultation_price >= 100 THEN '100-200元'
                   WHEN consultation_price >= 50 THEN '50-100元' ELSE '0-50元' END AS price_range
    FROM doc WHERE consultation_price IS NOT NULL
),
price_mart AS (
    SELECT d.snap AS dt, price_range, CAST(COUNT(*) AS BIGINT) AS doctor_count,
           ((20000 * COUNT(*) + MAX(t.total)) // (2 * MAX(t.total))) / 100.0 AS doctor_ratio,
           CAST(SUM(n) AS BIGINT) AS consultation_count, AVG(CAST(recommendation_star AS DOUBLE)) AS avg_recommendation_star,
           AVG(CAST(doctor_response_rate AS DOUBLE)) AS avg_response_rate
    FROM priced d JOIN (SELECT snap, COUNT(*) AS total FROM priced GROUP BY snap) t ON t.snap = d.snap
    GROUP BY d.snap, price_range
),
starred AS (
    SELECT *, CASE WHEN recommendation_star >= 4.5 THEN '非常满意' WHEN recommendation_star >= 4 THEN '满意'
                   WHEN recommendation_star >= 3 THEN '一般' WHEN recommendation_star >= 2 THEN '不满意'
                   ELSE '非常不满意' END AS satisfaction_level
    FROM doc WHERE recommendation_star IS NOT NULL
),
satisfaction_mart AS (
    SELECT d.snap AS dt, satisfaction_level, CAST(COUNT(*) AS BIGINT) AS doctor_count,
           ((20000 * COUNT(*) + MAX(t.total)) // (2 * MAX(t.total))) / 100.0 AS doctor_ratio,
           CAST(SUM(n) AS BIGINT) AS consultation_count, AVG(CAST(consultation_price AS DOUBLE)) AS avg_consultation_price
    FROM starred d JOIN (SELECT snap, COUNT(*) AS total FROM starred GROUP BY snap) t ON t.snap = d.snap
    GROUP BY d.snap, satisfaction_level
)
