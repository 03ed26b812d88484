SELECT CAST(COUNT(*) AS BIGINT) AS rows_appended FROM consultations WHERE dt = (SELECT MAX(dt) FROM doctors)
