-- Every issue and pull request as it was last seen.
WITH entries AS (
    SELECT repo_id, data_type, _insert_time, unnest(TRY_CAST(payload AS JSON) -> '$[*]') AS entry
    FROM repo_details
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL AND data_type IN ('issues', 'pulls')
),
sightings AS (
    SELECT
        repo_id,
        data_type,
        CASE WHEN json_type(entry, '$.id') LIKE '%BIGINT' THEN TRY_CAST(entry ->> '$.id' AS BIGINT) END AS entry_id,
        CASE WHEN json_type(entry, '$.number') LIKE '%BIGINT'
            THEN TRY_CAST(entry ->> '$.number' AS BIGINT) END AS entry_no,
        entry ->> '$.title' AS title,
        entry ->> '$.state' AS state,
        entry ->> '$.user.login' AS author,
        CASE WHEN regexp_full_match(entry ->> '$.created_at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(entry ->> '$.created_at', '%Y-%m-%dT%H:%M:%SZ') END AS created_at,
        CASE WHEN regexp_full_match(entry ->> '$.updated_at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(entry ->> '$.updated_at', '%Y-%m-%dT%H:%M:%SZ') END AS updated_at,
        CASE WHEN regexp_full_match(entry ->> '$.closed_at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(entry ->> '$.closed_at', '%Y-%m-%dT%H:%M:%SZ') END AS closed_at,
        _insert_time
    FROM entries
)
SELECT * EXCLUDE (_insert_time)
FROM sightings
WHERE entry_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY repo_id, data_type, entry_id
    ORDER BY _insert_time DESC, updated_at DESC, entry_no DESC, title DESC, state DESC, author DESC,
        created_at DESC, closed_at DESC
) = 1
