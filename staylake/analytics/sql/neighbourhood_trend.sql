WITH figures AS (
    SELECT city_slug, snapshot_date::DATE AS snapshot_date, neighbourhood, count(*) AS listings,
           list(price ORDER BY price NULLS LAST)[(count(price) + 1) // 2] AS median_price
    FROM fact_listings
    WHERE neighbourhood IS NOT NULL
    GROUP BY city_slug, snapshot_date, neighbourhood
), compared AS (
    SELECT t.city_slug, t.snapshot_date, neighbourhood, previous_date,
           coalesce(max(listings) FILTER (f.snapshot_date = t.snapshot_date), 0) AS listings,
           coalesce(max(f.listings) FILTER (f.snapshot_date = previous_date), 0)
               AS previous_listings,
           max(median_price) FILTER (f.snapshot_date = t.snapshot_date) AS median_price,
           max(f.median_price) FILTER (f.snapshot_date = previous_date) AS previous_median_price
    FROM listing_timeline t
    JOIN figures f
        ON f.city_slug = t.city_slug AND f.snapshot_date IN (t.snapshot_date, t.previous_date)
    WHERE previous_date IS NOT NULL
    GROUP BY t.city_slug, t.snapshot_date, neighbourhood, previous_date
)
SELECT * EXCLUDE (median_price, previous_median_price),
       (listings - previous_listings) / nullif(previous_listings, 0) AS listing_growth,
       median_price, previous_median_price,
       median_price / nullif(previous_median_price, 0) AS price_ratio
FROM compared
