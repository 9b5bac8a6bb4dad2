WITH located AS (
    SELECT city_slug, snapshot_date, id AS listing_id, room_type,
           $decimal(latitude) AS north, $decimal(longitude) AS east
    FROM clean_listings
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY city_slug)
), placed AS (
    SELECT * FROM located JOIN priced_listings USING (city_slug, snapshot_date, listing_id)
    WHERE north BETWEEN -90 AND 90 AND east BETWEEN -180 AND 180
), pairs AS (
    SELECT city_slug, snapshot_date, a.listing_id, b.listing_id AS comparable_id,
           $metres(a, b) AS distance_m, a.price, b.price AS comparable_price
    FROM placed a JOIN placed b USING (city_slug, snapshot_date, room_type)
    WHERE a.listing_id <> b.listing_id AND b.price IS NOT NULL
)
SELECT city_slug, snapshot_date, listing_id,
       (row_number() OVER (PARTITION BY city_slug, snapshot_date, listing_id
                           ORDER BY distance_m, comparable_id))::INTEGER AS comparable_rank,
       comparable_id, distance_m, price, comparable_price
FROM pairs
WHERE distance_m <= 1000
QUALIFY comparable_rank <= 5
