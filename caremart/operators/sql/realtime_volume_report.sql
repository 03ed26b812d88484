, dated AS (
    SELECT CASE WHEN regexp_full_match(substr(consultation_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(substr(consultation_date, 1, 10) AS DATE) END AS day
    FROM facts
)
SELECT * FROM (SELECT day AS consultation_date, CAST(COUNT(*) AS BIGINT) AS value
FROM dated WHERE day IS NOT NULL
GROUP BY day ORDER BY day DESC LIMIT 24
) ORDER BY consultation_date
