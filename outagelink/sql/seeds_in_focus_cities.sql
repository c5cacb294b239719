-- seeds_in_focus_cities: DuckDB query stating the result, over the input tables registered as views.
WITH fk AS (SELECT DISTINCT upper(rtrim(city, ' ')) AS k FROM focus_cities WHERE upper(rtrim(city, ' ')) <> '')
SELECT address_id, city, upper(rtrim(city, ' ')) AS city_key FROM addresses WHERE upper(rtrim(city, ' ')) IN (SELECT k FROM fk)
