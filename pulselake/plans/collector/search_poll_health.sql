-- Each poll's responses by what went wrong with them, and the list entries of the others.
SELECT
    crawl_batch,
    event_time,
    count(*) AS responses,
    count(*) FILTER (http_status = 403) AS rate_limited,
    count(*) FILTER (http_status NOT IN (200, 403)) AS failed,
    count(*) FILTER (http_status = 200 AND json_type(doc) IS DISTINCT FROM 'OBJECT') AS broken,
    CAST(coalesce(sum(json_array_length(doc, '$.items')) FILTER (http_status = 200), 0) AS BIGINT) AS listed
FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM search_responses)
GROUP BY ALL
