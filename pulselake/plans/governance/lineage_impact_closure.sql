-- Every table downstream of each table, by breadth-first search.
WITH RECURSIVE edges AS (
    SELECT DISTINCT source_table, target_table FROM lineage_log WHERE source_table != target_table
),
reach (upstream_table, downstream_table, hops) USING KEY (upstream_table, downstream_table) AS (
    SELECT source_table, target_table, 1 FROM edges
    UNION ALL
    SELECT DISTINCT newest.upstream_table, target_table, newest.hops + 1
    FROM reach newest JOIN edges ON source_table = newest.downstream_table
    WHERE target_table != newest.upstream_table AND NOT EXISTS (
        SELECT 1
        FROM recurring.reach known
        WHERE known.upstream_table = newest.upstream_table AND known.downstream_table = target_table
    )
)
SELECT * FROM reach
