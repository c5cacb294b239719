-- order_cities_by_name: DuckDB query stating the result, over the input tables registered as views.
WITH c AS (SELECT upper(rtrim(city, ' ')) AS city, count(*) AS points FROM addresses WHERE upper(rtrim(city, ' ')) <> '' GROUP BY 1)
SELECT city, points, CAST(row_number() OVER (ORDER BY city) AS INTEGER) AS position FROM c
