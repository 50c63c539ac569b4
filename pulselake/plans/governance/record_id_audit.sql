-- Record ids that repeat or aren't the hash of their content.
SELECT
    record_id,
    count(*) AS copies,
    count(DISTINCT (repo_id, stars, forks, open_issues)) AS versions,
    count(*) FILTER (record_id != md5(repo_id || ':' || event_time)) AS mismatches,
    min(_insert_time) AS first_time,
    max(_insert_time) AS last_time
FROM repo_observations
WHERE record_id IS NOT NULL
GROUP BY record_id
HAVING copies > 1 OR mismatches > 0
