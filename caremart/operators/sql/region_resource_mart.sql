, docs AS (SELECT hospital_id, COUNT(*) AS n FROM sd GROUP BY hospital_id)
SELECT h.province, h.city, CAST(COUNT(*) AS BIGINT) AS hospital_count,
       CAST(COALESCE(SUM(d.n), 0) AS BIGINT) AS doctor_count, (SELECT d FROM snap) AS dt
FROM sh h LEFT JOIN docs d ON d.hospital_id = h.hospital_id
GROUP BY h.province, h.city
