-- Observed languages numbered by first day; ten repositories make one mainstream.
WITH dated AS (
    SELECT
        *,
        CASE WHEN regexp_matches(event_time, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(left(event_time, 10) AS DATE) END
            AS event_day
    FROM repo_observations
),
languages AS (
    SELECT language AS language_name, min(event_day) AS first_day, count(DISTINCT repo_id) AS repo_cnt
    FROM dated
    WHERE event_day IS NOT NULL
    GROUP BY ALL
)
SELECT
    row_number() OVER (ORDER BY first_day, language_name) AS language_id,
    language_name,
    coalesce(category, 'Other') AS category,
    repo_cnt >= 10 AS is_mainstream,
    strftime(first_day, '%Y-%m-%d') AS first_seen_date,
    repo_cnt
FROM languages LEFT JOIN language_categories USING (language_name)
