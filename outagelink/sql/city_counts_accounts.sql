-- city_counts_accounts: DuckDB query stating the result, over the input tables registered as views.
SELECT upper(rtrim(city, ' ')) AS city, count(*) AS points FROM account_cache WHERE upper(rtrim(city, ' ')) <> '' GROUP BY 1
