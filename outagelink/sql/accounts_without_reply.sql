-- accounts_without_reply: DuckDB query stating the result, over the input tables registered as views.
SELECT account_id, premise_id, city, status FROM account_cache
WHERE premise_id IS NULL OR premise_id NOT IN (SELECT lookup_key FROM status_responses WHERE try_cast(body AS JSON) IS NOT NULL AND lookup_key IS NOT NULL)
