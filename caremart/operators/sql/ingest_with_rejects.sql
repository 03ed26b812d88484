WITH t AS (
    SELECT consultation_date IS NULL
           OR (regexp_full_match(substr(consultation_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND try_cast(substr(consultation_date, 1, 10) AS DATE) IS NOT NULL) AS ok
    FROM consultations
)
SELECT CAST(COUNT(*) AS BIGINT) AS total_records, CAST(count_if(ok) AS BIGINT) AS success_records,
       CAST(count_if(NOT ok) AS BIGINT) AS failed_records
FROM t
