, dated AS (
    SELECT snap, consultation_method, interactions, upper(trim(patient_gender)) AS g,
           CASE WHEN regexp_full_match(substr(consultation_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(substr(consultation_date, 1, 10) AS DATE) END AS day
    FROM facts
), mart AS (
    SELECT snap, day, consultation_method, COUNT(*) AS n,
           AVG(CAST(interactions AS DOUBLE)) AS inter,
           ((20000 * CAST(count_if(COALESCE(g IN ('男', 'M'), false)) AS BIGINT) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS male,
           ((20000 * CAST(count_if(COALESCE(g IN ('女', 'F'), false)) AS BIGINT) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS female
    FROM dated WHERE day IS NOT NULL GROUP BY snap, day, consultation_method
), labelled AS (
    SELECT strftime(day, '%Y-%m') AS period, * FROM mart WHERE n > 0
), agg AS (
    SELECT period, '全部' AS consultation_method, CAST(SUM(n) AS BIGINT) AS consultation_count,
           COALESCE(SUM(COALESCE(inter, 0) * n) / NULLIF(SUM(n), 0), 0) AS avg_interactions,
           COALESCE(SUM(COALESCE(male, 0) * n) / NULLIF(SUM(n), 0), 0) AS male_ratio,
           COALESCE(SUM(COALESCE(female, 0) * n) / NULLIF(SUM(n), 0), 0) AS female_ratio
    FROM labelled GROUP BY period
)
SELECT * FROM (SELECT * FROM agg ORDER BY period DESC LIMIT 180) ORDER BY period
