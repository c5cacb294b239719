-- discovery_coverage_by_city: DuckDB query stating the result, over the input tables registered as views.
WITH seeds AS (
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
m AS (
  SELECT s.seed_id, p.pos, p.premise_id, p.address, p.street_number, p.city, p.zip_code, p.service_type
  FROM seeds s JOIN pitems p ON s.lookup_key = p.lookup_key
  WHERE upper(rtrim(s.city, ' ')) <> '' AND p.premise_id IS NOT NULL AND p.city IS NOT NULL AND upper(p.city) = upper(s.city)
)
, sc AS (SELECT seed_id, lookup_key, upper(rtrim(city, ' ')) AS city FROM seeds WHERE upper(rtrim(city, ' ')) <> ''),
ak AS (SELECT DISTINCT lookup_key FROM premise_responses WHERE json_type(try_cast(body AS JSON), '$.body.Items') = 'ARRAY'),
ps AS (SELECT seed_id, count(*) AS found FROM m GROUP BY seed_id)
SELECT sc.city, count(*) AS seeds, count(sc.lookup_key) AS searchable, count(ak.lookup_key) AS answered,
       count(ps.found) AS matched, CAST(coalesce(sum(ps.found), 0) AS BIGINT) AS accounts
FROM sc LEFT JOIN ak ON sc.lookup_key = ak.lookup_key LEFT JOIN ps ON sc.seed_id = ps.seed_id
GROUP BY sc.city
