SELECT id, cluster_id, "timestamp", memory_used, memory_total, memory_percent, cpu_usage, hdfs_used, hdfs_total,
       hdfs_percent, created_at
FROM cluster_metrics
QUALIFY ROW_NUMBER() OVER (PARTITION BY cluster_id ORDER BY "timestamp" DESC, id DESC) = 1
