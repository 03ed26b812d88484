, dated AS (
    SELECT *, CASE WHEN regexp_full_match(substr(consultation_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN try_cast(substr(consultation_date, 1, 10) AS DATE) END AS day,
           upper(trim(patient_gender)) AS g
    FROM facts
)
SELECT day AS consultation_date, consultation_method,
       CAST(COUNT(*) AS BIGINT) AS consultation_count,
       AVG(CAST(interactions AS DOUBLE)) AS avg_interactions,
       ((20000 * CAST(count_if(COALESCE(g IN ('男', 'M'), false)) AS BIGINT) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS male_ratio,
       ((20000 * CAST(count_if(COALESCE(g IN ('女', 'F'), false)) AS BIGINT) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS female_ratio,
       (SELECT d FROM snap) AS dt
FROM dated
WHERE day IS NOT NULL
GROUP BY day, consultation_method
