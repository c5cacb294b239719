-- clean_address: DuckDB query stating the result, over the input tables registered as views.
WITH pl AS (
  SELECT lookup_key, max(attempt) AS attempt, arg_max(fetched_at, attempt) AS fetched_at, arg_max(body, attempt) AS body
  FROM premise_responses
  WHERE lookup_key IS NOT NULL AND json_type(try_cast(body AS JSON), '$.body.Items') = 'ARRAY'
  GROUP BY lookup_key
),
pitems AS (
  SELECT lookup_key, CAST(pos AS INTEGER) AS pos,
         json_extract_string(body, '$.body.Items[' || pos || '].pId') AS premise_id,
         json_extract_string(body, '$.body.Items[' || pos || '].address') AS address,
         json_extract_string(body, '$.body.Items[' || pos || '].streetNumber') AS street_number,
         json_extract_string(body, '$.body.Items[' || pos || '].city') AS city,
         json_extract_string(body, '$.body.Items[' || pos || '].zip') AS zip_code,
         json_extract_string(body, '$.body.Items[' || pos || '].serviceType') AS service_type
  FROM (SELECT lookup_key, body, unnest(range(CAST(json_array_length(body, '$.body.Items') AS BIGINT))) AS pos FROM pl)
)
SELECT lookup_key, pos, address, regexp_replace(address, '[^a-zA-Z0-9 \n.]', '', 'g') AS cleaned FROM pitems WHERE address IS NOT NULL
