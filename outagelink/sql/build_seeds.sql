-- build_seeds: DuckDB query stating the result, over the input tables registered as views.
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
)
SELECT seed_id, address_id, prefix_type, prefix_direction, street_name, street_type, suffix_direction, unit_number, city, state, zip_code, street_number, full_address, latitude, longitude, lookup_key, '' AS status, TIMESTAMP '2026-09-10 00:00:00' AS changed_at FROM seeds
