WITH landed AS (
    SELECT 'listings' AS table_name, row_id, landed_at FROM raw_listings
    UNION ALL SELECT 'calendar', row_id, landed_at FROM raw_calendar
    UNION ALL SELECT 'reviews', row_id, landed_at FROM raw_reviews
), timed AS (
    SELECT *, landed_at > min(landed_at) OVER (PARTITION BY city_slug, snapshot_date, table_name)
               AS late
    FROM judged_rows JOIN landed USING (table_name, row_id)
)
SELECT city_slug, snapshot_date, table_name, count(*) FILTER (late) AS late_rows,
       bool_or(late) AS rewritten,
       count(DISTINCT (key_id, key_date)) FILTER (reason IS NULL AND NOT late) AS rows_before,
       count(DISTINCT (key_id, key_date)) FILTER (reason IS NULL) AS rows_after
FROM timed
GROUP BY city_slug, snapshot_date, table_name
