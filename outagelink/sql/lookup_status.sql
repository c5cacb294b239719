-- lookup_status: DuckDB query stating the result, over the input tables registered as views.
WITH sl AS (
  SELECT lookup_key, max(attempt) AS attempt, arg_max(fetched_at, attempt) AS fetched_at, arg_max(body, attempt) AS body
  FROM status_responses
  WHERE lookup_key IS NOT NULL AND try_cast(body AS JSON) IS NOT NULL
  GROUP BY lookup_key
),
sp0 AS (
  SELECT lookup_key AS premise_id, attempt, fetched_at,
         json_type(body, '$.Items') = 'ARRAY' AS is_array,
         CASE WHEN json_type(body, '$.Items') = 'ARRAY' THEN CAST(json_array_length(body, '$.Items') AS BIGINT) END AS n,
         CASE WHEN json_type(body, '$.Items') = 'ARRAY' THEN
           [json_extract_string(body, '$.Items[' || i || '].message') FOR i IN range(CAST(json_array_length(body, '$.Items') AS BIGINT))] END AS msgs
  FROM sl
),
sp AS (
  SELECT premise_id, attempt, fetched_at,
         CASE WHEN NOT coalesce(is_array, false) THEN 'error' WHEN n = 0 THEN 'empty'
              WHEN list_count(msgs) = n THEN 'ok' ELSE 'error' END AS kind,
         CASE WHEN coalesce(is_array, false) AND n > 0 AND list_count(msgs) = n THEN regexp_replace(replace(msgs[n], '\u00a0', ' '), '[^\x20-\x7E\t\n\r\x0B\x0C]', '', 'g') END AS message,
         coalesce(is_array AND n > 0 AND msgs[1] IS NOT NULL, false) AS stops
  FROM sp0
),
st AS (
  SELECT premise_id, CASE kind WHEN 'ok' THEN message WHEN 'empty' THEN 'No Update Available'
                               ELSE 'Status Retrieval Error' END AS status_text
  FROM sp
)
SELECT a.account_id, a.premise_id, coalesce(sp.kind, 'error') AS kind, sp.message, coalesce(sp.stops, false) AS stops
FROM account_cache a LEFT JOIN sp ON a.premise_id = sp.premise_id
