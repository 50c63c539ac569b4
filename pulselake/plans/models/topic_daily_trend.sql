-- Repositories, stars and stars added per day and topic.
WITH daily AS (
    SELECT
        repo_id,
        CAST(_insert_time AS DATE) AS stat_date,
        max(stars) AS stars,
        coalesce(max(stars) - min(stars), 0) AS increment,
        list_distinct(flatten(list(topics))) AS topics
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
    GROUP BY ALL
)
SELECT
    stat_date,
    topic,
    count(*) AS repo_cnt,
    CAST(coalesce(sum(stars), 0) AS BIGINT) AS total_stars,
    CAST(sum(increment) AS BIGINT) AS stars_added
FROM (SELECT *, unnest(topics) AS topic FROM daily)
GROUP BY ALL
