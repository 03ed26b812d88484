, per_doctor AS (SELECT doctor_id, COUNT(*) AS n FROM facts GROUP BY doctor_id),
doc AS (SELECT d.*, COALESCE(p.n, 0) AS n FROM sd d LEFT JOIN per_doctor p ON p.doctor_id = d.doctor_id),
hosp AS (
    SELECT h.hospital_id, h.hospital_name, h.city,
           CASE WHEN h.hospital_level IN ('三级甲等', '三级乙等', '三级丙等') THEN 3
                WHEN h.hospital_level IN ('二级甲等', '二级乙等', '二级丙等') THEN 2
                WHEN h.hospital_level = '一级医院' THEN 1 END AS tier,
           COUNT(d.doctor_id) AS docs, COALESCE(SUM(d.n), 0) AS n,
           SUM(CAST(d.consultation_price AS DOUBLE)) AS ps, COUNT(d.consultation_price) AS pn,
           SUM(CAST(d.recommendation_star AS DOUBLE)) AS ss, COUNT(d.recommendation_star) AS sn
    FROM sh h LEFT JOIN doc d ON d.hospital_id = h.hospital_id
    GROUP BY h.hospital_id, h.hospital_name, h.city, h.hospital_level
),
names AS (
    SELECT city, hospital_name, SUM(n) AS n FROM hosp GROUP BY city, hospital_name
),
top AS (
    SELECT city, hospital_name,
           ROW_NUMBER() OVER (PARTITION BY city ORDER BY n DESC, hospital_name) AS r FROM names
)
SELECT h.city, CAST(COUNT(*) AS BIGINT) AS hospital_count, CAST(SUM(docs) AS BIGINT) AS doctor_count,
       CAST(SUM(h.n) AS BIGINT) AS consultation_count, AVG(CAST(tier AS DOUBLE)) AS avg_hospital_level,
       SUM(ps) / NULLIF(SUM(pn), 0) AS avg_consultation_price, SUM(ss) / NULLIF(SUM(sn), 0) AS avg_recommendation_star,
       MAX(t.hospital_name) AS top_hospital, (SELECT d FROM snap) AS dt
FROM hosp h LEFT JOIN top t ON t.city IS NOT DISTINCT FROM h.city AND t.r = 1
GROUP BY h.city
