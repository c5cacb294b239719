-- filter_cities: DuckDB query stating the result, over the input tables registered as views.
SELECT address_id, city, upper(rtrim(city, ' ')) AS city_key FROM addresses WHERE upper(rtrim(city, ' ')) <> ''
