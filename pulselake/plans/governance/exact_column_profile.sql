-- The figures of approx_column_profile, with exact distinct counts.
WITH cells AS (
    SELECT _insert_time, column_name, value
    FROM (
        SELECT
            _insert_time, record_id, CAST(repo_id AS VARCHAR) AS repo_id, repo_name, description, language,
            CAST(stars AS VARCHAR) AS stars, owner, license, crawl_batch, event_time
        FROM repo_observations
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (_insert_time))))
)
SELECT
    CAST(_insert_time AS DATE) AS ingest_date,
    column_name,
    count(*) AS row_cnt,
    count(*) - count(value) AS null_cnt,
    count(DISTINCT value) AS distinct_cnt
FROM cells
GROUP BY ALL
