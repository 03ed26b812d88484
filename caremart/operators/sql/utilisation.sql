SELECT id, cluster_id, "timestamp",
       CASE WHEN memory_total <> 0 THEN memory_used / memory_total * 100 END AS memory_util,
       CASE WHEN hdfs_total <> 0 THEN hdfs_used / hdfs_total * 100 END AS storage_util
FROM cluster_metrics
