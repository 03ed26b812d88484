, docs AS (SELECT dt, hospital_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM doctors) GROUP BY dt, hospital_id),
region AS (
    SELECT h.dt, h.province, h.city, COUNT(*) AS hospital_count, COALESCE(SUM(d.n), 0) AS doctor_count
    FROM hospitals h JOIN snaps s ON s.snap = h.dt
    LEFT JOIN docs d ON d.dt = h.dt AND d.hospital_id = h.hospital_id
    GROUP BY h.dt, h.province, h.city
)
SELECT city, CAST(SUM(hospital_count) AS BIGINT) AS hospital_count, CAST(SUM(doctor_count) AS BIGINT) AS doctor_count
FROM region
WHERE dt = (SELECT MAX(dt) FROM region) AND city IS NOT NULL AND trim(city) <> ''
GROUP BY city ORDER BY hospital_count DESC, city LIMIT 50
