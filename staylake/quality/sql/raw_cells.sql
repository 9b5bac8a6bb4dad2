-- One row per non-null value of the three raw tables.
SELECT 'listings' AS table_name, * FROM raw_listings
UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, city_slug, snapshot_date, landed_at))))
UNION ALL
SELECT 'calendar', * FROM raw_calendar
UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, city_slug, snapshot_date, landed_at))))
UNION ALL
SELECT 'reviews', * FROM raw_reviews
UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, city_slug, snapshot_date, landed_at))))
