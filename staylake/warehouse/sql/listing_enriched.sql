SELECT f.* EXCLUDE (host_key, location_key, property_key, date_key, availability_90),
       p.* EXCLUDE (city_slug, snapshot_date, listing_id, property_key, listing_name,
                    maximum_nights),
       h.* EXCLUDE (city_slug, snapshot_date, host_key, host_location, host_response_time,
                    host_total_listings_count),
       n.* EXCLUDE (city_slug, snapshot_date, location_key, neighbourhood, city)
FROM stg_fact_listings f
LEFT JOIN stg_dim_property p USING (city_slug, snapshot_date, property_key)
LEFT JOIN stg_dim_host h USING (city_slug, snapshot_date, host_key)
LEFT JOIN stg_dim_location n USING (city_slug, snapshot_date, location_key)
