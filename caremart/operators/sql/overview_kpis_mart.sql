, vals AS (
    SELECT '医院总数' AS indicator_name, CAST(COUNT(DISTINCT hospital_id) AS BIGINT) AS indicator_value FROM sh
    UNION ALL SELECT '医生总数', CAST(COUNT(DISTINCT doctor_id) AS BIGINT) FROM sd
    UNION ALL SELECT '疾病种类', CAST(COUNT(DISTINCT disease_name) AS BIGINT) FROM facts
    UNION ALL SELECT '城市数量', CAST(COUNT(DISTINCT city) AS BIGINT) FROM sh
    UNION ALL SELECT '科室数量', CAST(COUNT(DISTINCT department) AS BIGINT) FROM sd
    UNION ALL SELECT '问诊总量', CAST(NULLIF(COUNT(*), 0) AS BIGINT) FROM facts
)
SELECT indicator_name, indicator_value, TIMESTAMP '2024-06-30 12:00:00' AS etl_time, (SELECT d FROM snap) AS dt
FROM vals
