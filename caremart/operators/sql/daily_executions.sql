WITH days AS (
    SELECT CAST(d AS DATE) AS run_date
    FROM generate_series(DATE '2024-06-23', DATE '2024-06-29', INTERVAL 1 DAY) AS t(d)
)
SELECT days.run_date, strftime(days.run_date, '%m-%d') AS label,
       CAST(COUNT(e.id) AS BIGINT) AS run_count
FROM days LEFT JOIN collection_executions e
  ON CAST(e.start_time AS DATE) = days.run_date AND e.created_at <= TIMESTAMP '2024-06-30 12:00:00'
GROUP BY days.run_date
