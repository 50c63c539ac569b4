-- Dependencies whose source was loaded after the target last read it.
WITH reads AS (
    SELECT target_table, source_table, max(etl_time) AS read_at
    FROM lineage_log
    WHERE relation != 'FK' AND source_table != target_table
    GROUP BY ALL
)
SELECT
    target_table,
    source_table,
    read_at,
    source_loaded_at,
    (epoch_us(source_loaded_at) - epoch_us(read_at)) // 1000 AS behind_ms
FROM reads
JOIN (SELECT target_table AS source_table, max(read_at) AS source_loaded_at FROM reads GROUP BY 1) USING (source_table)
WHERE source_loaded_at > read_at
