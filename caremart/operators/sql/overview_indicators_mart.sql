, vals AS (
    SELECT '医院总数' AS indicator_name, CAST(COUNT(DISTINCT hospital_id) AS BIGINT) AS indicator_value FROM sh
    UNION ALL SELECT '医生总数', CAST(COUNT(DISTINCT doctor_id) AS BIGINT) FROM sd
    UNION ALL SELECT '疾病种类', CAST(COUNT(DISTINCT disease_name) AS BIGINT) FROM facts
    UNION ALL SELECT '城市数量', CAST(COUNT(DISTINCT city) AS BIGINT) FROM sh
    UNION ALL SELECT '科室数量', CAST(COUNT(DISTINCT department) AS BIGINT) FROM sd
    UNION ALL SELECT '问诊总量', CAST(NULLIF(COUNT(*), 0) AS BIGINT) FROM facts
)
SELECT CAST(COALESCE(MAX(CASE WHEN indicator_name = '医院总数' THEN indicator_value END), 0) AS BIGINT) AS hospitals,
       CAST(COALESCE(MAX(CASE WHEN indicator_name = '医生总数' THEN indicator_value END), 0) AS BIGINT) AS doctors,
       CAST(COALESCE(MAX(CASE WHEN indicator_name = '问诊总量' THEN indicator_value END), 0) AS BIGINT) AS consultations,
       CAST(COALESCE(MAX(CASE WHEN indicator_name = '疾病种类' THEN indicator_value END), 0) AS BIGINT) AS diseases,
       CAST(COALESCE(MAX(CASE WHEN indicator_name = '城市数量' THEN indicator_value END), 0) AS BIGINT) AS cities,
       CAST(COALESCE(MAX(CASE WHEN indicator_name = '科室数量' THEN indicator_value END), 0) AS BIGINT) AS departments,
       (SELECT d FROM snap) AS dt
FROM vals
