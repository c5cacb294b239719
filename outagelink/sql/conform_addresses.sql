-- conform_addresses: DuckDB query stating the result, over the input tables registered as views.
SELECT address_id, full_address, list_filter([CASE WHEN length(rtrim(prefix_type, ' ')) > 4 THEN 'prefix_type' END, CASE WHEN length(rtrim(prefix_direction, ' ')) > 4 THEN 'prefix_direction' END, CASE WHEN length(rtrim(street_name, ' ')) > 50 THEN 'street_name' END, CASE WHEN length(rtrim(street_type, ' ')) > 6 THEN 'street_type' END, CASE WHEN length(rtrim(suffix_direction, ' ')) > 4 THEN 'suffix_direction' END, CASE WHEN length(rtrim(unit_number, ' ')) > 10 THEN 'unit_number' END, CASE WHEN length(rtrim(city, ' ')) > 50 THEN 'city' END, CASE WHEN length(rtrim(state, ' ')) > 2 THEN 'state' END, CASE WHEN length(rtrim(zip_code, ' ')) > 20 THEN 'zip_code' END, CASE WHEN length(rtrim(street_number, ' ')) > 10 THEN 'street_number' END, CASE WHEN length(rtrim(full_address, ' ')) > 254 THEN 'full_address' END], lambda x: x IS NOT NULL) AS problems FROM addresses
