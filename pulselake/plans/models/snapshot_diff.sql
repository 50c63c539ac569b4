-- Inserts, update pairs and deletes between consecutive daily snapshots.
WITH snapshots AS (
    SELECT
        strftime(_insert_time, '%Y-%m-%d') AS snapshot_date,
        dense_rank() OVER (ORDER BY snapshot_date) AS day_no,
        repo_id, repo_name, language, stars, forks
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY repo_id, snapshot_date
        ORDER BY _insert_time DESC, record_id DESC, repo_name DESC, language DESC, stars DESC, forks DESC
    ) = 1
),
sides AS (
    SELECT day_no, true AS is_later, repo_id, repo_name, language, stars, forks FROM snapshots
    UNION ALL
    SELECT day_no + 1, false, repo_id, repo_name, language, stars, forks FROM snapshots
)
SELECT
    snapshot_date,
    repo_id,
    CASE WHEN count(*) OVER (PARTITION BY day_no, repo_id) = 2 THEN if(is_later, '+U', '-U')
        ELSE if(is_later, '+I', '-D') END AS op,
    repo_name, language, stars, forks
FROM sides JOIN (SELECT DISTINCT day_no, snapshot_date FROM snapshots) USING (day_no)
QUALIFY count(*) OVER (PARTITION BY day_no, repo_id, repo_name, language, stars, forks) = 1
