-- Every write to the daily snapshot, each later one with the retraction of the one before.
WITH writes AS (
    SELECT
        repo_id,
        strftime(_insert_time, '%Y-%m-%d') AS snapshot_date,
        row_number() OVER (
            PARTITION BY repo_id, snapshot_date
            ORDER BY _insert_time, record_id NULLS FIRST, language, stars NULLS FIRST, forks NULLS FIRST
        ) AS write_no,
        count(*) OVER (PARTITION BY repo_id, snapshot_date) AS write_cnt,
        language, stars, forks, _insert_time AS etl_time
    FROM (SELECT DISTINCT repo_id, _insert_time, record_id, language, stars, forks FROM repo_observations)
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
)
SELECT repo_id, snapshot_date, write_no, if(write_no = 1, '+I', '+U') AS op, language, stars, forks, etl_time
FROM writes
UNION ALL
SELECT repo_id, snapshot_date, write_no + 1, '-U', language, stars, forks, etl_time
FROM writes
WHERE write_no < write_cnt
