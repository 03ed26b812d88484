SELECT CASE WHEN disease_category IS NULL OR disease_category = '' THEN '未分类' ELSE disease_category END AS category,
       CASE WHEN disease_name IS NULL OR disease_name = '' THEN '未知疾病' ELSE disease_name END AS name,
       CAST(SUM(COALESCE(cnt, 0)) AS BIGINT) AS consultation_count, MAX(snap) AS dt
FROM disease_mart WHERE snap = (SELECT MAX(snap) FROM disease_mart)
GROUP BY 1, 2 ORDER BY consultation_count DESC, category, name LIMIT 20
