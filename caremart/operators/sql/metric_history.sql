SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY cluster_id ORDER BY "timestamp" DESC, id DESC) AS INTEGER) AS position
FROM cluster_metrics
QUALIFY position <= 100
