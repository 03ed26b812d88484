WITH d AS (
    SELECT consultation_id,
           CASE WHEN regexp_full_match(substr(consultation_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(substr(consultation_date, 1, 10) AS DATE) END AS day
    FROM consultations
)
SELECT consultation_id, strftime(day, '%Y-%m-%d') AS day,
       strftime(CAST(date_trunc('week', day) AS DATE), '%Y-%m-%d') AS week,
       strftime(day, '%Y-%m') AS month,
       CAST(year(day) AS VARCHAR) || '-Q' || CAST(quarter(day) AS VARCHAR) AS quarter
FROM d
