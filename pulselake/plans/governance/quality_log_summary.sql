-- Each check's results so far, its last one, and its runs since it last passed.
WITH runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY check_name ORDER BY checked_at NULLS FIRST, id) AS run_no,
        CASE WHEN json_type(doc, '$.failed_rows') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> '$.failed_rows' AS BIGINT) END AS failed
    FROM (SELECT *, TRY_CAST(detail AS JSON) AS doc FROM quality_check_log)
)
SELECT
    check_name,
    count(*) AS runs,
    count(*) FILTER (status = 'WARN') AS warn_runs,
    count(*) FILTER (status = 'FAIL') AS fail_runs,
    arg_max(status, run_no) AS last_status,
    arg_max_null(checked_at, run_no) AS last_checked_at,
    count(*) - coalesce(max(run_no) FILTER (status = 'PASS'), 0) AS runs_since_pass,
    CAST(coalesce(sum(failed), 0) AS BIGINT) AS failed_rows
FROM runs
GROUP BY check_name
