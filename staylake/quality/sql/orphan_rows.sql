WITH children AS (
    SELECT 'calendar' AS table_name, city_slug, snapshot_date, listing_id FROM clean_calendar
    UNION ALL SELECT 'reviews', city_slug, snapshot_date, listing_id FROM clean_reviews
), counted AS (
    SELECT table_name, city_slug, snapshot_date, listing_id, count(*) AS orphan_count
    FROM children
    ANTI JOIN (SELECT *, id AS listing_id FROM clean_listings)
        USING (city_slug, snapshot_date, listing_id)
    GROUP BY ALL
)
SELECT counted.*,
       CASE WHEN ids IS NULL THEN 'no_listings_file'
            WHEN list_contains(ids, listing_id) THEN 'listing_rejected'
            ELSE 'listing_unknown' END AS cause
FROM counted
LEFT JOIN (SELECT city_slug, snapshot_date, list(id) AS ids FROM typed_listings GROUP BY ALL)
    USING (city_slug, snapshot_date)
