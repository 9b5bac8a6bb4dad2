-- Every raw row of the three tables with its key and, if it is invalid, the reason.
SELECT 'listings' AS table_name, row_id, city_slug, snapshot_date, id AS key_id,
       NULL::DATE AS key_date,
       CASE WHEN id IS NULL THEN 'bad_id'
            WHEN NOT (price BETWEEN 0 AND 10000) THEN 'price_out_of_range' END AS reason
FROM typed_listings
UNION ALL
SELECT 'calendar', row_id, city_slug, snapshot_date, listing_id, date,
       CASE WHEN listing_id IS NULL THEN 'bad_listing_id' WHEN date IS NULL THEN 'bad_date' END
FROM typed_calendar
UNION ALL
SELECT 'reviews', row_id, city_slug, snapshot_date, id, NULL,
       CASE WHEN id IS NULL THEN 'bad_id' WHEN listing_id IS NULL THEN 'bad_listing_id' END
FROM typed_reviews
