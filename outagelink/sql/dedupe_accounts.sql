-- dedupe_accounts: DuckDB query stating the result, over the input tables registered as views.
SELECT account_id, address, street_number, city, zip_code, premise_id, service_type, status, changed_at FROM account_cache QUALIFY row_number() OVER (PARTITION BY premise_id ORDER BY account_id) = 1
