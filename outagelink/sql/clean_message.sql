-- clean_message: DuckDB query stating the result, over the input tables registered as views.
WITH r AS (SELECT DISTINCT lookup_key, attempt, body FROM status_responses
           WHERE json_type(try_cast(body AS JSON), '$.Items') = 'ARRAY'),
i AS (SELECT lookup_key, attempt, CAST(pos AS INTEGER) AS pos,
             json_extract_string(body, '$.Items[' || pos || '].message') AS message
      FROM (SELECT lookup_key, attempt, body, unnest(range(CAST(json_array_length(body, '$.Items') AS BIGINT))) AS pos FROM r))
SELECT lookup_key, attempt, pos, message, regexp_replace(replace(message, '\u00a0', ' '), '[^\x20-\x7E\t\n\r\x0B\x0C]', '', 'g') AS cleaned FROM i WHERE message IS NOT NULL
