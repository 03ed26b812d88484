, trend AS (
    SELECT DISTINCT snap,
           CASE WHEN regexp_full_match(substr(consultation_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(substr(consultation_date, 1, 10) AS DATE) END AS day, consultation_method
    FROM facts
),
counts AS (
    SELECT 'ads_overview' AS table_name, snap AS dt, 6 AS row_count FROM snaps
    UNION ALL SELECT 'ads_hospital_ranking', snap, COUNT(*) FROM hos GROUP BY snap
    UNION ALL SELECT 'ads_doctor_ranking', snap, COUNT(*) FROM doc GROUP BY snap
    UNION ALL SELECT 'ads_disease_analysis', snap, COUNT(*) FROM disease_mart GROUP BY snap
    UNION ALL SELECT 'ads_region_medical_resource', snap, COUNT(DISTINCT (province, city)) FROM hos GROUP BY snap
    UNION ALL SELECT 'ads_department_service_analysis', snap, COUNT(DISTINCT department) + MAX(CASE WHEN department IS NULL THEN 1 ELSE 0 END)
              FROM doc GROUP BY snap
    UNION ALL SELECT 'ads_consultation_trend', snap, COUNT(*) FROM trend WHERE day IS NOT NULL GROUP BY snap
    UNION ALL SELECT 'ads_doctor_title_analysis', dt, COUNT(*) FROM title_mart GROUP BY dt
    UNION ALL SELECT 'ads_hospital_level_analysis', dt, COUNT(*) FROM level_mart GROUP BY dt
    UNION ALL SELECT 'ads_price_range_analysis', dt, COUNT(*) FROM price_mart GROUP BY dt
    UNION ALL SELECT 'ads_satisfaction_analysis', dt, COUNT(*) FROM satisfaction_mart GROUP BY dt
    UNION ALL SELECT 'ads_city_medical_comparison', dt, COUNT(*) FROM city_mart GROUP BY dt
),
grid AS (
    SELECT t.table_name, s.snap AS dt FROM (SELECT DISTINCT table_name FROM counts) t, snaps s
)
SELECT g.table_name, g.dt, CAST(COALESCE(c.row_count, 0) AS BIGINT) AS row_count
FROM grid g LEFT JOIN counts c ON c.table_name = g.table_name AND c.dt = g.dt
WHERE g.dt = (SELECT MAX(snap) FROM snaps)
