-- reply_health_by_hour: DuckDB query stating the result, over the input tables registered as views.
WITH r AS (SELECT 'premise' AS service, date_trunc('hour', fetched_at) AS hour,
       CASE WHEN body IS NULL THEN 'no_body' WHEN try_cast(body AS JSON) IS NULL THEN 'not_json'
            WHEN json_type(try_cast(body AS JSON), '$.body.Items') IS DISTINCT FROM 'ARRAY' THEN 'other_json'
            WHEN json_array_length(body, '$.body.Items') = 0 THEN 'empty' ELSE 'with_items' END AS c
FROM premise_responses
UNION ALL SELECT 'status' AS service, date_trunc('hour', fetched_at) AS hour,
       CASE WHEN body IS NULL THEN 'no_body' WHEN try_cast(body AS JSON) IS NULL THEN 'not_json'
            WHEN json_type(try_cast(body AS JSON), '$.Items') IS DISTINCT FROM 'ARRAY' THEN 'other_json'
            WHEN json_array_length(body, '$.Items') = 0 THEN 'empty' ELSE 'with_items' END AS c
FROM status_responses)
SELECT service, hour, count(*) AS replies, count(*) FILTER (c = 'with_items') AS with_items,
       count(*) FILTER (c = 'empty') AS empty, count(*) FILTER (c = 'other_json') AS other_json,
       count(*) FILTER (c = 'not_json') AS not_json, count(*) FILTER (c = 'no_body') AS no_body
FROM r GROUP BY service, hour
