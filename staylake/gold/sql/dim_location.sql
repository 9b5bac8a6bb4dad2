SELECT city_slug, snapshot_date::VARCHAR AS snapshot_date, neighbourhood, city, country,
       md5(country || '|' || city || '|' || neighbourhood) AS location_key,
       $decimal(latitude) AS latitude, $decimal(longitude) AS longitude
FROM (
    SELECT city_slug, snapshot_date, neighbourhood_cleansed AS neighbourhood, row_id, latitude,
           longitude, coalesce(city, city_slug) AS city, coalesce(country, 'unknown') AS country
    FROM clean_listings LEFT JOIN cities USING (city_slug)
)
WHERE neighbourhood IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY city_slug, snapshot_date, neighbourhood)
