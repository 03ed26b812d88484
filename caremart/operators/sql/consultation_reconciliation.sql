WITH snaps AS (SELECT DISTINCT dt AS d FROM doctors),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY consultation_id) AS copy,
           CASE WHEN regexp_full_match(substr(consultation_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(substr(consultation_date, 1, 10) AS DATE) END AS day
    FROM consultations
),
members AS (
    SELECT DISTINCT m.dt, m.doctor_id, h.hospital_id IS NOT NULL AS known_hospital
    FROM doctors m LEFT JOIN hospitals h ON h.dt = m.dt AND h.hospital_id = m.hospital_id
),
judged AS (
    SELECT s.d, n.day, n.disease_name, m.known_hospital,
           CASE WHEN n.dt > s.d THEN 'later' WHEN n.copy > 1 THEN 'repeated' WHEN n.doctor_id IS NULL THEN 'no_doctor'
                WHEN n.doctor_id NOT IN (SELECT doctor_id FROM doctors) THEN 'unknown_doctor'
                WHEN m.doctor_id IS NULL THEN 'absent_doctor' ELSE 'counted' END AS outcome
    FROM numbered n CROSS JOIN snaps s LEFT JOIN members m ON m.dt = s.d AND m.doctor_id = n.doctor_id
),
found AS (
    SELECT d, outcome FROM judged
    UNION ALL SELECT d, 'undated' FROM judged WHERE outcome = 'counted' AND day IS NULL
    UNION ALL SELECT d, 'no_disease' FROM judged WHERE outcome = 'counted' AND disease_name IS NULL
    UNION ALL SELECT d, 'no_hospital' FROM judged WHERE outcome = 'counted' AND NOT known_hospital
),
outcomes AS (SELECT unnest(['later', 'repeated', 'no_doctor', 'unknown_doctor', 'absent_doctor', 'counted', 'undated',
                            'no_disease', 'no_hospital']) AS outcome)
SELECT s.d, o.outcome, COUNT(f.outcome)
FROM snaps s CROSS JOIN outcomes o LEFT JOIN found f ON f.d = s.d AND f.outcome = o.outcome
GROUP BY s.d, o.outcome
