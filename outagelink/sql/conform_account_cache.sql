-- conform_account_cache: DuckDB query stating the result, over the input tables registered as views.
SELECT account_id, list_filter([CASE WHEN length(rtrim(address, ' ')) > 254 THEN 'address' END, CASE WHEN length(rtrim(street_number, ' ')) > 20 THEN 'street_number' END, CASE WHEN length(rtrim(city, ' ')) > 50 THEN 'city' END, CASE WHEN length(rtrim(zip_code, ' ')) > 20 THEN 'zip_code' END, CASE WHEN length(rtrim(premise_id, ' ')) > 20 THEN 'premise_id' END, CASE WHEN length(rtrim(service_type, ' ')) > 10 THEN 'service_type' END, CASE WHEN length(rtrim(status, ' ')) > 1000 THEN 'status' END], lambda x: x IS NOT NULL) AS problems FROM account_cache
