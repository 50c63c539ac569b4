-- The rows of language_imputation, without the prediction.
SELECT
    repo_id,
    CAST(len(list_distinct(flatten(list(topics)))) AS INTEGER) AS tag_cnt,
    max(nullif(language, 'Unknown')) AS known_language
FROM repo_observations
WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL
GROUP BY repo_id
HAVING known_language IS NULL OR min(_insert_time) >= DATE '2026-06-01'
