-- The 150 most starred repositories created after 2026-01-01, in pages of 50.
WITH latest AS (
    SELECT repo_id, repo_name, stars, created_at
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL AND stars IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY repo_id ORDER BY _insert_time DESC, record_id DESC, stars DESC, created_at DESC, repo_name DESC
    ) = 1
)
SELECT CAST(row_number() OVER (ORDER BY stars DESC, repo_id) AS INTEGER) AS place, (place + 49) // 50 AS page_no, *
FROM latest
WHERE CASE WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(left(created_at, 10) AS DATE) END
    > DATE '2026-01-01'
QUALIFY place <= 150
