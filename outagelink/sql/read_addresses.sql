-- read_addresses: DuckDB query stating the result, over the input tables registered as views.
SELECT address_id, prefix_type, prefix_direction, street_name, street_type, suffix_direction, unit_number, city, state, zip_code, street_number, full_address, latitude, longitude FROM addresses
