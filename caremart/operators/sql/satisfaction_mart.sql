, per_doctor AS (SELECT doctor_id, COUNT(*) AS n FROM facts GROUP BY doctor_id),
doc AS (
    SELECT d.*, COALESCE(p.n, 0) AS n,
           CASE WHEN d.recommendation_star >= 4.5 THEN '非常满意' WHEN d.recommendation_star >= 4 THEN '满意'
                WHEN d.recommendation_star >= 3 THEN '一般' WHEN d.recommendation_star >= 2 THEN '不满意'
                ELSE '非常不满意' END AS satisfaction_level
    FROM sd d LEFT JOIN per_doctor p ON p.doctor_id = d.doctor_id
    WHERE d.recommendation_star IS NOT NULL
)
SELECT satisfaction_level, CAST(COUNT(*) AS BIGINT) AS doctor_count,
       ((20000 * COUNT(*) + (SELECT COUNT(*) FROM doc)) // (2 * (SELECT COUNT(*) FROM doc))) / 100.0 AS doctor_ratio,
       CAST(SUM(n) AS BIGINT) AS consultation_count,
       AVG(CAST(consultation_price AS DOUBLE)) AS avg_consultation_price, (SELECT d FROM snap) AS dt
FROM doc GROUP BY satisfaction_level
