SELECT l.city_slug, l.snapshot_date::VARCHAR AS snapshot_date, l.id AS listing_id,
       md5(l.id || '|' || l.snapshot_date) AS property_key, l.name AS listing_name,
       property_type, room_type, accommodates, bedrooms, bathrooms, beds, amenities, p.price,
       minimum_nights, maximum_nights, instant_bookable,
       CASE WHEN p.price IS NULL THEN 'unknown'
            WHEN p.price < 100 THEN 'budget'
            WHEN p.price < 200 THEN 'mid-range'
            WHEN p.price < 400 THEN 'premium'
            ELSE 'luxury' END AS price_tier
FROM clean_listings l
JOIN priced_listings p
    ON p.city_slug = l.city_slug AND p.snapshot_date = l.snapshot_date AND p.listing_id = l.id
