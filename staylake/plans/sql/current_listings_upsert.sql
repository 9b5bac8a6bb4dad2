SELECT listing_id, city_slug, listing_name, room_type, accommodates, price, price_tier,
       min(snapshot_date::DATE) OVER listing AS first_seen,
       max(snapshot_date::DATE) OVER listing AS last_seen, count(*) OVER listing AS sightings
FROM dim_property
WINDOW listing AS (PARTITION BY listing_id)
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY snapshot_date DESC, city_slug) = 1
