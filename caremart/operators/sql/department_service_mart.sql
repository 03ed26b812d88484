, per_doctor AS (SELECT doctor_id, COUNT(*) AS n FROM facts GROUP BY doctor_id),
doc AS (
    SELECT d.*, COALESCE(p.n, 0) AS n, h.hospital_name
    FROM sd d LEFT JOIN per_doctor p ON p.doctor_id = d.doctor_id
    LEFT JOIN sh h ON h.hospital_id = d.hospital_id
),
by_name AS (
    SELECT department, hospital_name, SUM(n) AS n FROM doc WHERE hospital_name IS NOT NULL
    GROUP BY department, hospital_name
),
top AS (
    SELECT department, hospital_name AS top_hospital,
           ROW_NUMBER() OVER (PARTITION BY department ORDER BY n DESC, hospital_name) AS r
    FROM by_name
)
SELECT doc.department, CAST(COUNT(*) AS BIGINT) AS doctor_count,
       CAST(COUNT(DISTINCT doc.hospital_id) AS BIGINT) AS hospital_count,
       CAST(SUM(doc.n) AS BIGINT) AS consultation_count,
       AVG(CAST(doc.consultation_price AS DOUBLE)) AS avg_consultation_price,
       AVG(CAST(doc.recommendation_star AS DOUBLE)) AS avg_recommendation_star,
       ((20000 * CAST(count_if(COALESCE(doc.is_online, false)) AS BIGINT) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS online_ratio,
       MAX(t.top_hospital) AS top_hospital, MAX(doc.dt) AS dt
FROM doc LEFT JOIN top t ON t.department IS NOT DISTINCT FROM doc.department AND t.r = 1
GROUP BY doc.department
