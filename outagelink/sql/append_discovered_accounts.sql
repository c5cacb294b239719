-- append_discovered_accounts: DuckDB query stating the result, over the input tables registered as views.
WITH fk AS (SELECT DISTINCT upper(rtrim(city, ' ')) AS k FROM focus_cities WHERE upper(rtrim(city, ' ')) <> ''),
seeds AS (
  SELECT CAST(row_number() OVER (ORDER BY upper(full_address) NULLS FIRST, prefix_type NULLS FIRST, prefix_direction NULLS FIRST, street_name NULLS FIRST, street_type NULLS FIRST, suffix_direction NULLS FIRST, unit_number NULLS FIRST, city NULLS FIRST, state NULLS FIRST, zip_code NULLS FIRST, street_number NULLS FIRST, full_address NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, address_id NULLS FIRST) AS BIGINT) AS seed_id, a.*,
         CASE WHEN (prefix_type IS NULL OR prefix_direction IS NULL OR street_type IS NULL OR suffix_direction IS NULL) THEN NULL ELSE CASE ((CASE WHEN rtrim(prefix_type, chr(32)) <> '' THEN 1 ELSE 0 END) * 8 + (CASE WHEN rtrim(prefix_direction, chr(32)) <> '' THEN 1 ELSE 0 END) * 4 + (CASE WHEN rtrim(street_type, chr(32)) <> '' THEN 1 ELSE 0 END) * 2 + (CASE WHEN rtrim(suffix_direction, chr(32)) <> '' THEN 1 ELSE 0 END))
        WHEN 0 THEN street_number || ' ' || street_name
        WHEN 2 THEN street_number || ' ' || street_name || ' ' || street_type
        WHEN 1 THEN street_number || ' ' || street_name || ' ' || suffix_direction
        WHEN 3 THEN street_number || ' ' || street_name || ' ' || street_type || ' ' || suffix_direction
        WHEN 8 THEN street_number || ' ' || street_name || ' ' || prefix_type
        WHEN 4 THEN street_number || ' ' || prefix_direction || ' ' || street_name
        WHEN 6 THEN street_number || ' ' || prefix_direction || ' ' || street_name || ' ' || street_type
      END END AS lookup_key
  FROM addresses a
),
pl AS (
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
),
sl AS (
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
),
m AS (
  SELECT s.seed_id, p.pos, p.premise_id, p.address, p.street_number, p.city, p.zip_code, p.service_type
  FROM seeds s JOIN pitems p ON s.lookup_key = p.lookup_key
  WHERE upper(rtrim(s.city, ' ')) IN (SELECT k FROM fk) AND p.premise_id IS NOT NULL AND p.city IS NOT NULL AND upper(p.city) = upper(s.city)
)
, d AS (
  SELECT CAST(row_number() OVER (ORDER BY seed_id, pos) AS BIGINT) AS account_id,
         regexp_replace(m.address, '[^a-zA-Z0-9 \n.]', '', 'g') AS address, m.street_number, m.city, m.zip_code, m.premise_id, m.service_type,
         coalesce(st.status_text, 'Status Retrieval Error') AS status, TIMESTAMP '2026-09-10 00:00:00' AS changed_at
  FROM m LEFT JOIN st ON m.premise_id = st.premise_id
)
SELECT account_id, address, street_number, city, zip_code, premise_id, service_type, status, changed_at FROM account_cache
UNION ALL
SELECT account_id + (SELECT coalesce(max(account_id), 0) FROM account_cache), address, street_number, city, zip_code,
       premise_id, service_type, status, changed_at FROM d
