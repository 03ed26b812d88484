-- Shared prefix: the newest doctor snapshot, its doctors and hospitals, and its facts
-- (consultations loaded on or before it, once each, of snapshot doctors).
WITH snap AS (SELECT MAX(dt) AS d FROM doctors),
sd AS (SELECT DISTINCT doc.* FROM doctors doc, snap WHERE doc.dt = snap.d),
sh AS (SELECT hos.* FROM hospitals hos, snap WHERE hos.dt = snap.d),
facts AS (
    SELECT DISTINCT c.consultation_id, c.doctor_id, c.consultation_date, c.consultation_method,
           c.disease_name, c.disease_category, c.patient_gender, c.interactions, c.dt
    FROM consultations c, snap
    WHERE c.dt <= snap.d AND c.doctor_id IN (SELECT doctor_id FROM sd)
)
