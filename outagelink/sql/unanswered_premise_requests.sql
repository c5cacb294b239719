-- unanswered_premise_requests: DuckDB query stating the result, over the input tables registered as views.
WITH preq AS (
  SELECT DISTINCT CASE WHEN (prefix_type IS NULL OR prefix_direction IS NULL OR street_type IS NULL OR suffix_direction IS NULL) THEN NULL ELSE CASE ((CASE WHEN rtrim(prefix_type, chr(32)) <> '' THEN 1 ELSE 0 END) * 8 + (CASE WHEN rtrim(prefix_direction, chr(32)) <> '' THEN 1 ELSE 0 END) * 4 + (CASE WHEN rtrim(street_type, chr(32)) <> '' THEN 1 ELSE 0 END) * 2 + (CASE WHEN rtrim(suffix_direction, chr(32)) <> '' THEN 1 ELSE 0 END))
        WHEN 0 THEN street_number || ' ' || street_name
        WHEN 2 THEN street_number || ' ' || street_name || ' ' || street_type
        WHEN 1 THEN street_number || ' ' || street_name || ' ' || suffix_direction
        WHEN 3 THEN street_number || ' ' || street_name || ' ' || street_type || ' ' || suffix_direction
        WHEN 8 THEN street_number || ' ' || street_name || ' ' || prefix_type
        WHEN 4 THEN street_number || ' ' || prefix_direction || ' ' || street_name
        WHEN 6 THEN street_number || ' ' || prefix_direction || ' ' || street_name || ' ' || street_type
      END END AS lookup_key FROM addresses WHERE upper(rtrim(city, ' ')) <> '' AND CASE WHEN (prefix_type IS NULL OR prefix_direction IS NULL OR street_type IS NULL OR suffix_direction IS NULL) THEN NULL ELSE CASE ((CASE WHEN rtrim(prefix_type, chr(32)) <> '' THEN 1 ELSE 0 END) * 8 + (CASE WHEN rtrim(prefix_direction, chr(32)) <> '' THEN 1 ELSE 0 END) * 4 + (CASE WHEN rtrim(street_type, chr(32)) <> '' THEN 1 ELSE 0 END) * 2 + (CASE WHEN rtrim(suffix_direction, chr(32)) <> '' THEN 1 ELSE 0 END))
        WHEN 0 THEN street_number || ' ' || street_name
        WHEN 2 THEN street_number || ' ' || street_name || ' ' || street_type
        WHEN 1 THEN street_number || ' ' || street_name || ' ' || suffix_direction
        WHEN 3 THEN street_number || ' ' || street_name || ' ' || street_type || ' ' || suffix_direction
        WHEN 8 THEN street_number || ' ' || street_name || ' ' || prefix_type
        WHEN 4 THEN street_number || ' ' || prefix_direction || ' ' || street_name
        WHEN 6 THEN street_number || ' ' || prefix_direction || ' ' || street_name || ' ' || street_type
      END END IS NOT NULL
)
, ok AS (SELECT DISTINCT lookup_key FROM premise_responses WHERE json_type(try_cast(body AS JSON), '$.body.Items') = 'ARRAY'),
tries AS (SELECT lookup_key, count(DISTINCT attempt) AS tries FROM premise_responses GROUP BY 1)
SELECT q.lookup_key, 'https://premise.example/search?address=' || replace(replace(replace(url_encode(q.lookup_key), '%20', '+'), '~', '%7E'), '%2A', '*') AS url, coalesce(t.tries, 0) AS tries
FROM preq q LEFT JOIN tries t ON q.lookup_key = t.lookup_key
WHERE q.lookup_key NOT IN (SELECT lookup_key FROM ok)
