-- The daily snapshot after the messages were merged into it, and what became of each row.
WITH decoded AS (
    SELECT
        doc ->> '$.record_id' AS record_id,
        CASE WHEN json_type(doc, '$.repo_id') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> '$.repo_id' AS BIGINT) END AS repo_id,
        doc ->> '$.repo_name' AS repo_name,
        coalesce(doc ->> '$.language', 'Unknown') AS language,
        CASE WHEN json_type(doc, '$.stars') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.stars' AS BIGINT) END AS stars,
        CASE WHEN json_type(doc, '$.forks') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.forks' AS BIGINT) END AS forks,
        msg_time AS _insert_time
    FROM (SELECT *, TRY_CAST(msg_value AS JSON) AS doc FROM repo_messages)
    WHERE json_type(doc) = 'OBJECT'
),
versions AS (
    SELECT record_id, repo_id, repo_name, language, stars, forks, _insert_time, true AS was_stored
    FROM repo_observations
    UNION ALL
    SELECT *, false FROM decoded
)
SELECT
    repo_id,
    strftime(_insert_time, '%Y-%m-%d') AS snapshot_date,
    repo_name,
    language AS primary_language,
    stars,
    forks,
    _insert_time AS etl_time,
    CASE
        WHEN was_stored THEN 'kept'
        WHEN bool_or(was_stored) OVER (PARTITION BY repo_id, snapshot_date) THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM versions
WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY repo_id, snapshot_date
    ORDER BY _insert_time DESC, record_id DESC, repo_name DESC, language DESC, stars DESC, forks DESC,
        was_stored DESC
) = 1
