WITH ids AS (
    SELECT city_slug, snapshot_date, 'listings' AS table_name,
           unnest(['id', 'host_id']) AS column_name, unnest([id, $id(host_id)]) AS number
    FROM clean_listings
    UNION ALL
    SELECT city_slug, snapshot_date, 'calendar', 'listing_id', listing_id FROM clean_calendar
    UNION ALL
    SELECT city_slug, snapshot_date, 'reviews', unnest(['id', 'listing_id', 'reviewer_id']),
           unnest([id, listing_id, reviewer_id])
    FROM clean_reviews
)
SELECT city_slug, snapshot_date, table_name, column_name, count(number) AS rows_with_id,
       count(number) FILTER (TRY_CAST(number AS INTEGER) IS NULL) AS wide_rows,
       count(DISTINCT number) FILTER (TRY_CAST(number AS INTEGER) IS NULL) AS wide_ids,
       max(number) AS max_id
FROM ids
GROUP BY city_slug, snapshot_date, table_name, column_name
