-- latest_premise_replies: DuckDB query stating the result, over the input tables registered as views.
WITH pl AS (
  SELECT lookup_key, max(attempt) AS attempt, arg_max(fetched_at, attempt) AS fetched_at, arg_max(body, attempt) AS body
  FROM premise_responses
  WHERE lookup_key IS NOT NULL AND json_type(try_cast(body AS JSON), '$.body.Items') = 'ARRAY'
  GROUP BY lookup_key
)
SELECT lookup_key, attempt, fetched_at, body FROM pl
