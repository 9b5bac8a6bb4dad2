WITH sizes AS (
    SELECT city_slug, snapshot_date, table_name, coalesce(clean_row_count, 0) AS clean_rows
    FROM (SELECT DISTINCT city_slug, snapshot_date,
                 unnest(['listings', 'calendar', 'reviews']) AS table_name
          FROM quality_metrics)
    LEFT JOIN quality_metrics USING (city_slug, snapshot_date, table_name)
)
SELECT n.*, o.snapshot_date AS previous_date, o.clean_rows AS previous_rows,
       (n.clean_rows - o.clean_rows) / o.clean_rows AS relative_change
FROM sizes n
ASOF LEFT JOIN (SELECT * FROM sizes WHERE clean_rows > 0) o
    ON o.city_slug = n.city_slug AND o.table_name = n.table_name
    AND n.snapshot_date > o.snapshot_date
