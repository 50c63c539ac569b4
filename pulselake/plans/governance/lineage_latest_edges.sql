-- The latest entry of every lineage edge.
SELECT
    source_table, target_table, relation, batch_id, etl_time,
    count(*) OVER (PARTITION BY source_table, target_table) AS entries
FROM lineage_log
QUALIFY row_number() OVER (PARTITION BY source_table, target_table ORDER BY etl_time DESC, id DESC) = 1
