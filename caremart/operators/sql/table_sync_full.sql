SELECT CAST(COUNT(*) AS BIGINT) AS rows_copied FROM consultations
