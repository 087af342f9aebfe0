-- Storage per layer and dataset from the newest listing entry of each path.
WITH current AS (
    SELECT layer, dataset, coalesce(size_bytes, 0) AS size_bytes
    FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) AS rn
          FROM lake_files)
    WHERE rn = 1
)
SELECT layer, dataset, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes,
       CAST(round(CAST(sum(size_bytes) AS DECIMAL(38, 6)) / 1048576, 1) AS DOUBLE) AS size_mb,
       CAST(round(CAST(sum(size_bytes) AS DECIMAL(38, 6)) * 100 / (500 * 1048576), 1) AS DOUBLE) AS pct_of_limit
FROM current
GROUP BY layer, dataset
