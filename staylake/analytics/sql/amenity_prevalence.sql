WITH readable AS (
    SELECT city_slug, snapshot_date::DATE AS snapshot_date, listing_id, price, amenities,
           count(*) OVER (PARTITION BY city_slug, snapshot_date) AS base
    FROM dim_property
    WHERE CASE WHEN json_valid(amenities) THEN json_type(amenities) = 'ARRAY' END
), having_it AS (
    SELECT DISTINCT * EXCLUDE (amenities),
           lower(trim(unnest(from_json(amenities, '["VARCHAR"]')), ' ')) AS amenity
    FROM readable
)
SELECT city_slug, snapshot_date, amenity, count(*) AS listings, count(*) / base AS share,
       avg(price) AS avg_price
FROM having_it
WHERE amenity <> ''
GROUP BY city_slug, snapshot_date, amenity, base
