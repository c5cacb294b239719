-- compose_lookup_key_null_aware: DuckDB query stating the result, over the input tables registered as views.
SELECT address_id, CASE WHEN NOT (prefix_type IS NULL OR prefix_direction IS NULL OR street_type IS NULL OR suffix_direction IS NULL) THEN CASE WHEN (prefix_type IS NULL OR prefix_direction IS NULL OR street_type IS NULL OR suffix_direction IS NULL) THEN NULL ELSE CASE ((CASE WHEN rtrim(prefix_type, chr(32)) <> '' THEN 1 ELSE 0 END) * 8 + (CASE WHEN rtrim(prefix_direction, chr(32)) <> '' THEN 1 ELSE 0 END) * 4 + (CASE WHEN rtrim(street_type, chr(32)) <> '' THEN 1 ELSE 0 END) * 2 + (CASE WHEN rtrim(suffix_direction, chr(32)) <> '' THEN 1 ELSE 0 END))
        WHEN 0 THEN street_number || ' ' || street_name
        WHEN 2 THEN street_number || ' ' || street_name || ' ' || street_type
        WHEN 1 THEN street_number || ' ' || street_name || ' ' || suffix_direction
        WHEN 3 THEN street_number || ' ' || street_name || ' ' || street_type || ' ' || suffix_direction
        WHEN 8 THEN street_number || ' ' || street_name || ' ' || prefix_type
        WHEN 4 THEN street_number || ' ' || prefix_direction || ' ' || street_name
        WHEN 6 THEN street_number || ' ' || prefix_direction || ' ' || street_name || ' ' || street_type
      END END ELSE CASE ((CASE WHEN prefix_type IS NOT NULL THEN 1 ELSE 0 END) * 8 + (CASE WHEN prefix_direction IS NOT NULL THEN 1 ELSE 0 END) * 4 + (CASE WHEN street_type IS NOT NULL THEN 1 ELSE 0 END) * 2 + (CASE WHEN suffix_direction IS NOT NULL THEN 1 ELSE 0 END))
        WHEN 0 THEN street_number || ' ' || street_name
        WHEN 2 THEN street_number || ' ' || street_name || ' ' || street_type
        WHEN 1 THEN street_number || ' ' || street_name || ' ' || suffix_direction
        WHEN 3 THEN street_number || ' ' || street_name || ' ' || street_type || ' ' || suffix_direction
        WHEN 8 THEN street_number || ' ' || street_name || ' ' || prefix_type
        WHEN 4 THEN street_number || ' ' || prefix_direction || ' ' || street_name
        WHEN 6 THEN street_number || ' ' || prefix_direction || ' ' || street_name || ' ' || street_type
      END END AS lookup_key FROM addresses
