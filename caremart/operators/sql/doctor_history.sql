WITH snaps AS (SELECT dt, row_number() OVER (ORDER BY dt) AS k FROM (SELECT DISTINCT dt FROM doctors)),
states AS (
    SELECT DISTINCT d.doctor_id, s.k, d.dt, d.doctor_name, d.doctor_title, d.department, d.hospital_id, h.hospital_name,
           h.hospital_level, d.consultation_price
    FROM doctors d JOIN snaps s USING (dt) LEFT JOIN hospitals h ON h.dt = d.dt AND h.hospital_id = d.hospital_id
),
runs AS (
    SELECT *, k - row_number() OVER (PARTITION BY doctor_id, doctor_name, doctor_title, department, hospital_id, hospital_name,
                                     hospital_level, consultation_price ORDER BY k) AS run
    FROM states
)
SELECT doctor_id, MIN(dt), MAX(dt), MAX(dt) = (SELECT MAX(dt) FROM doctors), doctor_name, doctor_title, department,
       hospital_id, hospital_name, hospital_level, consultation_price
FROM runs
GROUP BY doctor_id, doctor_name, doctor_title, department, hospital_id, hospital_name, hospital_level, consultation_price, run
