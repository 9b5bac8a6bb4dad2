WITH arrivals AS (
    SELECT city_slug, snapshot_date::VARCHAR AS snapshot_date, min(landed_at) AS arrived_at
    FROM raw_listings GROUP BY ALL
), on_time AS (
    SELECT * FROM arrivals a WHERE NOT EXISTS (
        SELECT 1 FROM arrivals b
        WHERE b.city_slug = a.city_slug AND b.snapshot_date > a.snapshot_date
            AND b.arrived_at < a.arrived_at
    )
), sightings AS (
    SELECT *, snapshot_date::DATE AS valid_from,
           struct_pack(price_tier, property_type, room_type, accommodates, bedrooms) AS tracked
    FROM dim_property SEMI JOIN on_time USING (city_slug, snapshot_date)
    QUALIFY city_slug = min(city_slug) OVER (PARTITION BY listing_id, snapshot_date)
), openings AS (
    SELECT * FROM sightings
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY listing_id ORDER BY valid_from)
), earlier AS (
    SELECT listing_id, valid_from,
           lead(valid_from) OVER (PARTITION BY listing_id ORDER BY valid_from) AS valid_to,
           city_slug, price_tier, property_type, room_type, accommodates, bedrooms
    FROM openings
)
SELECT listing_id, valid_from,
       CASE WHEN e.city_slug IS NULL THEN 'added'
            WHEN e.valid_to IS DISTINCT FROM h.valid_to OR e.city_slug <> h.city_slug THEN 'revised'
            ELSE 'same' END AS change,
       h.valid_to, h.city_slug, h.price_tier, h.property_type, h.room_type, h.accommodates,
       h.bedrooms
FROM property_history h LEFT JOIN earlier e USING (listing_id, valid_from)
UNION ALL BY NAME
SELECT *, 'removed' AS change FROM earlier ANTI JOIN property_history USING (listing_id, valid_from)
