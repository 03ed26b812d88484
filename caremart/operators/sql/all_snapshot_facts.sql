-- Shared prefix for reports over every snapshot: each doctors dt is a snapshot; its facts are
-- consultations loaded on or before it, once each, of doctors present in it.
WITH snaps AS (SELECT DISTINCT dt AS snap FROM doctors),
members AS (SELECT DISTINCT dt AS snap, doctor_id FROM doctors),
once AS (
    SELECT DISTINCT consultation_id, doctor_id, consultation_date, consultation_method, disease_name,
           disease_category, patient_gender, interactions, dt
    FROM consultations
),
facts AS (
    SELECT s.snap, o.*
    FROM once o JOIN snaps s ON o.dt <= s.snap
    JOIN members m ON m.snap = s.snap AND m.doctor_id = o.doctor_id
)
