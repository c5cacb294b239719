-- shared_premises: DuckDB query stating the result, over the input tables registered as views.
SELECT premise_id, count(*) AS accounts, count(DISTINCT upper(rtrim(city, ' '))) AS cities, min(account_id) AS kept_account_id
FROM account_cache WHERE premise_id IS NOT NULL GROUP BY premise_id HAVING count(*) >= 2
