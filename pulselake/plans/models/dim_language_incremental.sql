-- Observed languages numbered by the monthly load that first held them, then by name.
WITH languages AS (
    SELECT language AS language_name, min(_insert_time) AS first_time
    FROM repo_observations
    WHERE _insert_time IS NOT NULL
    GROUP BY ALL
)
SELECT
    row_number() OVER (ORDER BY date_trunc('month', first_time), language_name) AS language_id,
    language_name,
    coalesce(category, 'Other') AS category,
    strftime(first_time, '%Y-%m-%d') AS first_seen_date,
    strftime(first_time, '%Y-%m') AS added_month
FROM languages LEFT JOIN language_categories USING (language_name)
