SELECT *, (SELECT CAST(COUNT(*) AS BIGINT) FROM datasource_usage) AS total,
       CAST(ceil((SELECT COUNT(*) FROM datasource_usage) / 100.0) AS BIGINT) AS pages,
       100 < (SELECT COUNT(*) FROM datasource_usage) AS has_next, false AS has_previous
FROM datasource_usage ORDER BY created_at DESC, id DESC LIMIT 100
