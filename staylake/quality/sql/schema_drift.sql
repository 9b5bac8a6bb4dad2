WITH files AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY city_slug, table_name ORDER BY snapshot_date)
               AS previous_date
    FROM (SELECT DISTINCT city_slug, snapshot_date, table_name FROM file_columns)
    QUALIFY previous_date IS NOT NULL
), present AS (
    SELECT f.*, column_name, data_type AS new_type
    FROM files f JOIN file_columns USING (city_slug, snapshot_date, table_name)
), earlier AS (
    SELECT f.*, column_name, data_type AS old_type
    FROM files f
    JOIN file_columns c ON c.city_slug = f.city_slug AND c.table_name = f.table_name
        AND c.snapshot_date = f.previous_date
)
SELECT city_slug, snapshot_date, table_name, column_name, previous_date,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed'
            ELSE 'retyped' END AS change,
       old_type, new_type
FROM present
FULL JOIN earlier USING (city_slug, snapshot_date, table_name, column_name, previous_date)
WHERE old_type IS DISTINCT FROM new_type
