WITH tiers AS (
    SELECT t.*, listing_id, price_tier
    FROM dim_property p
    JOIN listing_timeline t ON t.city_slug = p.city_slug AND t.snapshot_date = p.snapshot_date::DATE
), moves AS (
    SELECT city_slug, snapshot_date, coalesce(o.price_tier, 'absent') AS from_tier,
           coalesce(n.price_tier, 'absent') AS to_tier, previous_date, count(*) AS listings
    FROM (SELECT * FROM tiers WHERE previous_date IS NOT NULL) n
    FULL JOIN (
        SELECT city_slug, next_date AS snapshot_date, tiers.snapshot_date AS previous_date,
               listing_id, price_tier
        FROM tiers WHERE next_date IS NOT NULL
    ) o USING (city_slug, snapshot_date, previous_date, listing_id)
    GROUP BY ALL
)
SELECT *, listings / sum(listings) OVER (PARTITION BY city_slug, snapshot_date, from_tier) AS share
FROM moves
