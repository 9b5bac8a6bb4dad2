WITH located AS (
    SELECT city_slug, snapshot_date, id AS listing_id,
           nullif(neighbourhood_cleansed, '') AS neighbourhood,
           $decimal(latitude) AS north, $decimal(longitude) AS east
    FROM clean_listings
), placed AS (
    SELECT * FROM located WHERE north BETWEEN -90 AND 90 AND east BETWEEN -180 AND 180
), voters AS (
    SELECT city_slug, snapshot_date, a.listing_id, b.neighbourhood, $metres(a, b) AS distance_m
    FROM placed a JOIN placed b USING (city_slug, snapshot_date)
    WHERE a.neighbourhood IS NULL AND b.neighbourhood IS NOT NULL AND distance_m <= 1000
    QUALIFY row_number() OVER (PARTITION BY city_slug, snapshot_date, a.listing_id
                               ORDER BY distance_m, b.listing_id) <= 5
), winners AS (
    SELECT city_slug, snapshot_date, listing_id, neighbourhood, count(*) AS votes,
           min(distance_m) AS distance_m
    FROM voters
    GROUP BY city_slug, snapshot_date, listing_id, neighbourhood
    QUALIFY row_number() OVER (PARTITION BY city_slug, snapshot_date, listing_id
                               ORDER BY count(*) DESC, min(voters.distance_m), neighbourhood) = 1
)
SELECT city_slug, snapshot_date, listing_id, winners.neighbourhood, votes, distance_m
FROM located LEFT JOIN winners USING (city_slug, snapshot_date, listing_id)
WHERE located.neighbourhood IS NULL
