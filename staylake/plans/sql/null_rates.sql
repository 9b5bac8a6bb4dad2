WITH cells AS (
    SELECT 'listings' AS table_name, * FROM (
        SELECT city_slug, snapshot_date,
               COLUMNS(* EXCLUDE (city_slug, snapshot_date, row_id)) IS NULL
        FROM clean_listings
    ) UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (city_slug, snapshot_date))))
    UNION ALL
    SELECT 'calendar', * FROM (
        SELECT city_slug, snapshot_date,
               COLUMNS(* EXCLUDE (city_slug, snapshot_date, row_id)) IS NULL
        FROM clean_calendar
    ) UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (city_slug, snapshot_date))))
    UNION ALL
    SELECT 'reviews', * FROM (
        SELECT city_slug, snapshot_date,
               COLUMNS(* EXCLUDE (city_slug, snapshot_date, row_id)) IS NULL
        FROM clean_reviews
    ) UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (city_slug, snapshot_date))))
)
SELECT city_slug, snapshot_date, table_name, column_name, count(*) AS row_count,
       count(*) FILTER (missing) AS null_count, count(*) FILTER (missing) / count(*) AS null_rate
FROM cells
GROUP BY city_slug, snapshot_date, table_name, column_name
