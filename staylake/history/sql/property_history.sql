WITH sightings AS (
    SELECT *, snapshot_date::DATE AS valid_from,
           struct_pack(price_tier, property_type, room_type, accommodates, bedrooms) AS tracked
    FROM stg_dim_property
    QUALIFY city_slug = min(city_slug) OVER (PARTITION BY listing_id, snapshot_date)
), openings AS (
    SELECT * FROM sightings
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY listing_id ORDER BY valid_from)
)
SELECT listing_id, valid_from,
       lead(valid_from) OVER (PARTITION BY listing_id ORDER BY valid_from) AS valid_to,
       md5(listing_id || '|' || valid_from) AS version_id,
       * EXCLUDE (listing_id, valid_from, tracked)
FROM openings
