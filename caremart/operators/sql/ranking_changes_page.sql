, hospital_places AS (
    SELECT snap, 'hospital' AS page, hospital_id AS id, CAST(NULL AS VARCHAR) AS category, hospital_name AS name, n,
           row_number() OVER (PARTITION BY snap ORDER BY n DESC, hospital_id) AS place
    FROM hosp
),
doctor_places AS (
    SELECT snap, 'doctor' AS page, doctor_id AS id, CAST(NULL AS VARCHAR) AS category, doctor_name AS name, n,
           row_number() OVER (PARTITION BY snap ORDER BY n DESC, doctor_id) AS place
    FROM doc
),
disease_places AS (
    SELECT snap, 'disease' AS page, disease_name AS id, disease_category AS category, disease_name AS name, COUNT(*) AS n,
           row_number() OVER (PARTITION BY snap ORDER BY COUNT(*) DESC, disease_name, disease_category NULLS FIRST) AS place
    FROM facts WHERE disease_name IS NOT NULL GROUP BY snap, disease_name, disease_category
),
places AS (SELECT * FROM hospital_places UNION ALL SELECT * FROM doctor_places UNION ALL SELECT * FROM disease_places),
steps AS (SELECT snap, lag(snap) OVER (ORDER BY snap) AS before FROM snaps),
now AS (SELECT s.snap AS dt, p.* FROM places p JOIN steps s ON s.snap = p.snap WHERE s.before IS NOT NULL),
earlier AS (SELECT s.snap AS dt, p.* FROM places p JOIN steps s ON s.before = p.snap)
SELECT COALESCE(n.dt, e.dt), COALESCE(n.page, e.page), COALESCE(n.id, e.id), COALESCE(n.category, e.category),
       CASE WHEN n.dt IS NOT NULL THEN n.name ELSE e.name END, n.place, e.place, n.n, e.n
FROM now n FULL JOIN earlier e
  ON n.dt = e.dt AND n.page = e.page AND n.id = e.id AND n.category IS NOT DISTINCT FROM e.category
