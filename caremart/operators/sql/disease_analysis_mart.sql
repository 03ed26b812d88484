, named AS (SELECT f.*, d.department AS dep, d.hospital_id AS hid FROM facts f JOIN sd d ON d.doctor_id = f.doctor_id
            WHERE f.disease_name IS NOT NULL),
busiest AS (
    SELECT disease_name, disease_category, dep,
           ROW_NUMBER() OVER (PARTITION BY disease_name, disease_category ORDER BY COUNT(*) DESC, dep) AS r
    FROM named WHERE dep IS NOT NULL GROUP BY disease_name, disease_category, dep
),
per AS (
    SELECT disease_name, disease_category, COUNT(*) AS n, COUNT(DISTINCT doctor_id) AS docs,
           COUNT(DISTINCT hid) AS hosps
    FROM named GROUP BY disease_name, disease_category
)
SELECT p.disease_name, p.disease_category, b.dep AS department, CAST(p.n AS BIGINT) AS consultation_count,
       ((20000 * CAST(p.n AS BIGINT) + (SELECT COUNT(*) FROM named)) // (2 * (SELECT COUNT(*) FROM named))) / 100.0
           AS consultation_ratio,
       CAST(p.docs AS BIGINT) AS doctor_count, CAST(p.hosps AS BIGINT) AS hospital_count,
       CAST(ROW_NUMBER() OVER (ORDER BY p.n DESC, p.disease_name, p.disease_category NULLS FIRST) AS BIGINT) AS ranking,
       (SELECT d FROM snap) AS dt
FROM per p LEFT JOIN busiest b
  ON b.disease_name = p.disease_name AND b.disease_category IS NOT DISTINCT FROM p.disease_category AND b.r = 1
