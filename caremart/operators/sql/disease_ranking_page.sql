SELECT disease_name, disease_category, department, CAST(cnt AS BIGINT) AS consultation_count, consultation_ratio,
       CAST(docs AS BIGINT) AS doctor_count, CAST(hosps AS BIGINT) AS hospital_count, CAST(ranking AS BIGINT) AS ranking,
       snap AS dt
FROM disease_mart
ORDER BY ranking NULLS FIRST, dt DESC, disease_name NULLS FIRST, disease_category NULLS FIRST LIMIT 50
