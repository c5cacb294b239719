-- accounts_in_seed_cities: DuckDB query stating the result, over the input tables registered as views.
SELECT account_id, address, street_number, city, zip_code, premise_id, service_type, status, changed_at FROM account_cache WHERE upper(rtrim(city, ' ')) <> '' AND upper(rtrim(city, ' ')) IN (SELECT upper(rtrim(city, ' ')) FROM addresses)
