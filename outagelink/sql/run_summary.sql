-- run_summary: DuckDB query stating the result, over the input tables registered as views.
SELECT count(*) AS records, count(DISTINCT upper(rtrim(city, ' '))) AS cities FROM account_cache
