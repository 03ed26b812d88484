SELECT CAST(consultation_id AS BIGINT) AS consultation_id, doctor_id,
       CASE WHEN regexp_full_match(substr(consultation_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(substr(consultation_date, 1, 10) AS DATE) END AS consultation_date,
       consultation_method, disease_name, disease_category, patient_gender,
       CAST(interactions AS BIGINT) AS interactions, created_at, dt
FROM consultations
