-- Each day's star ranking, with the move since the day before and the run of listed days.
WITH daily AS (
    SELECT
        repo_id,
        CAST(_insert_time AS DATE) AS stat_date,
        max(stars) AS stars
    FROM repo_observations
    WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL AND stars IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY stat_date ORDER BY stars DESC, repo_id) AS place,
        stat_date - CAST(row_number() OVER (PARTITION BY repo_id ORDER BY stat_date) AS INTEGER) AS streak
    FROM daily
)
SELECT
    stat_date,
    repo_id,
    stars,
    place,
    lag(place) OVER in_streak AS previous_place,
    previous_place - place AS places_gained,
    row_number() OVER in_streak AS streak_days
FROM ranked
WINDOW in_streak AS (PARTITION BY repo_id, streak ORDER BY stat_date)
