-- latest_status_replies: DuckDB query stating the result, over the input tables registered as views.
WITH sl AS (
  SELECT lookup_key, max(attempt) AS attempt, arg_max(fetched_at, attempt) AS fetched_at, arg_max(body, attempt) AS body
  FROM status_responses
  WHERE lookup_key IS NOT NULL AND try_cast(body AS JSON) IS NOT NULL
  GROUP BY lookup_key
)
SELECT lookup_key, attempt, fetched_at, body FROM sl
