SELECT city_slug, snapshot_date, listing_id, md5(listing_id || '|' || snapshot_date) AS fact_key,
       host_key, location_key, neighbourhood, property_key,
       strftime(last_scraped, '%Y%m%d')::INTEGER AS date_key,
       coalesce(c.city, city_slug) AS city, p.price, review_scores_rating,
       review_scores_cleanliness, review_scores_location, number_of_reviews,
       $integer(availability_365) AS availability_365,
       $integer(availability_90) AS availability_90,
       $integer(availability_30) AS availability_30,
       $integer(calculated_host_listings_count) AS calculated_host_listings_count
FROM (
    SELECT * REPLACE (snapshot_date::VARCHAR AS snapshot_date, $id(host_id) AS host_id),
           id AS listing_id, neighbourhood_cleansed AS neighbourhood
    FROM clean_listings
) l
LEFT JOIN dim_property p USING (city_slug, snapshot_date, listing_id)
LEFT JOIN dim_host USING (city_slug, snapshot_date, host_id)
LEFT JOIN dim_location USING (city_slug, snapshot_date, neighbourhood)
LEFT JOIN cities c USING (city_slug)
