-- Each table's longest chain of dependencies, unless a cycle blocks it.
WITH RECURSIVE tables AS (
    SELECT source_table AS table_name FROM lineage_log UNION SELECT target_table FROM lineage_log
),
edges AS (
    SELECT DISTINCT source_table, target_table
    FROM lineage_log
    WHERE source_table != target_table AND relation != 'FK'
),
reach (upstream, downstream) AS (
    SELECT * FROM edges
    UNION
    SELECT upstream, target_table FROM reach JOIN edges ON source_table = downstream
),
blocked_tables AS (
    SELECT DISTINCT downstream FROM reach WHERE upstream IN (SELECT upstream FROM reach WHERE upstream = downstream)
),
chains (table_name, length) AS (
    SELECT table_name, 0 FROM tables WHERE table_name NOT IN (SELECT * FROM blocked_tables)
    UNION
    SELECT target_table, length + 1
    FROM chains JOIN edges ON source_table = table_name
    WHERE target_table NOT IN (SELECT * FROM blocked_tables)
)
SELECT table_name, max(length) AS wave, wave IS NULL AS blocked
FROM tables LEFT JOIN chains USING (table_name)
GROUP BY table_name
