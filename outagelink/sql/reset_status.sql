-- reset_status: DuckDB query stating the result, over the input tables registered as views.
SELECT account_id, address, street_number, city, zip_code, premise_id, service_type, CAST(NULL AS VARCHAR) AS status, TIMESTAMP '2026-09-10 00:00:00' AS changed_at FROM account_cache
