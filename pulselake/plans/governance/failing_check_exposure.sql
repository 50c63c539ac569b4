-- Tables that fail a check or lie downstream of one that does, found breadth first from the failing ones.
WITH RECURSIVE
latest AS (
    SELECT check_name, status
    FROM quality_check_log
    QUALIFY row_number() OVER (PARTITION BY check_name ORDER BY checked_at DESC, id DESC) = 1
),
failing AS (
    SELECT split_part(check_name, ':', 1) AS failing_table, count(*) AS checks
    FROM latest
    WHERE status = 'FAIL'
    GROUP BY ALL
),
edges AS (SELECT DISTINCT source_table, target_table FROM lineage_log),
reached (failing_table, table_name, hops) USING KEY (failing_table, table_name) AS (
    SELECT failing_table, failing_table, 0 FROM failing
    UNION ALL
    SELECT DISTINCT reached.failing_table, target_table, hops + 1
    FROM reached JOIN edges ON table_name = source_table
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.reached AS known
        WHERE known.failing_table = reached.failing_table AND known.table_name = target_table
    )
)
SELECT
    table_name,
    first(failing_table ORDER BY hops, failing_table) AS nearest_failing_table,
    min(hops) AS hops,
    count(*) AS failing_tables,
    CAST(sum(checks) AS BIGINT) AS failing_checks
FROM reached JOIN failing USING (failing_table)
GROUP BY table_name
