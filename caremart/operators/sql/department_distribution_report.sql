, per_doctor AS (SELECT snap, doctor_id, COUNT(*) AS n FROM facts GROUP BY snap, doctor_id),
doc AS (
    SELECT d.*, d.dt AS snap, COALESCE(p.n, 0) AS n, h.hospital_name
    FROM (SELECT DISTINCT * FROM doctors) d
    LEFT JOIN per_doctor p ON p.snap = d.dt AND p.doctor_id = d.doctor_id
    LEFT JOIN hospitals h ON h.dt = d.dt AND h.hospital_id = d.hospital_id
),
by_name AS (
    SELECT snap, department, hospital_name, SUM(n) AS n FROM doc WHERE hospital_name IS NOT NULL
    GROUP BY snap, department, hospital_name
),
top AS (
    SELECT snap, department, hospital_name AS top_hospital,
           ROW_NUMBER() OVER (PARTITION BY snap, department ORDER BY n DESC, hospital_name) AS r
    FROM by_name
),
mart AS (
    SELECT doc.snap AS dt, doc.department, COUNT(*) AS doctor_count, COUNT(DISTINCT doc.hospital_id) AS hospital_count,
           SUM(doc.n) AS consultation_count,
           AVG(CAST(doc.consultation_price AS DOUBLE)) AS avg_consultation_price,
           AVG(CAST(doc.recommendation_star AS DOUBLE)) AS avg_recommendation_star,
           ((20000 * CAST(count_if(COALESCE(doc.is_online, false)) AS BIGINT) + COUNT(*)) // (2 * COUNT(*))) / 100.0
               AS online_ratio,
           MAX(t.top_hospital) AS top_hospital
    FROM doc LEFT JOIN top t ON t.snap = doc.snap AND t.department IS NOT DISTINCT FROM doc.department AND t.r = 1
    GROUP BY doc.snap, doc.department
),
newest AS (
    SELECT * FROM mart WHERE dt = (SELECT MAX(dt) FROM mart)
      AND department IS NOT NULL AND trim(department) <> ''
)
SELECT department AS name, CAST(COALESCE(SUM(COALESCE(consultation_count, 0)), 0) AS BIGINT) AS value
FROM newest GROUP BY department ORDER BY value DESC, name LIMIT 10
