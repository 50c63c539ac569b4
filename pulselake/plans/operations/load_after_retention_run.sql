-- The language trend and net star changes of one load of everything, with nothing purged.
WITH both_sources AS (
    SELECT record_id, repo_id, repo_name, language, stars, _insert_time FROM repo_observations
    UNION ALL
    SELECT
        doc ->> '$.record_id',
        CASE WHEN json_type(doc, '$.repo_id') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.repo_id' AS BIGINT) END,
        doc ->> '$.repo_name',
        coalesce(doc ->> '$.language', 'Unknown'),
        CASE WHEN json_type(doc, '$.stars') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.stars' AS BIGINT) END,
        msg_time
    FROM (SELECT *, TRY_CAST(msg_value AS JSON) AS doc FROM repo_messages)
    WHERE json_type(doc) = 'OBJECT' AND msg_time >= TIMESTAMP '2026-06-22 12:00'
),
seen AS (SELECT * FROM both_sources WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL),
readings AS (
    SELECT repo_id, _insert_time, stars
    FROM seen
    WHERE stars IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo_id, _insert_time ORDER BY record_id DESC, stars DESC) = 1
),
changes AS (
    SELECT repo_id, _insert_time::DATE AS stat_date, sum(change) AS net
    FROM (SELECT *, stars - lag(stars) OVER (PARTITION BY repo_id ORDER BY _insert_time) AS change FROM readings)
    GROUP BY ALL
),
days AS (
    SELECT repo_id, _insert_time::DATE AS stat_date, max(language) AS language, max(stars) AS highest
    FROM seen
    GROUP BY ALL
),
trend AS (
    SELECT stat_date, language, coalesce(sum(highest), 0)::BIGINT AS total_stars, coalesce(sum(net), 0) AS net_stars
    FROM days LEFT JOIN changes USING (repo_id, stat_date)
    GROUP BY ALL
)
SELECT
    stat_date, language, total_stars, coalesce((total_stars - before) / nullif(before, 0), 0) AS stars_growth_rate,
    net_stars::BIGINT AS net_stars
FROM (SELECT *, lag(total_stars) OVER (PARTITION BY language ORDER BY stat_date) AS before FROM trend)
