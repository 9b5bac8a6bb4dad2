WITH repeated AS (
    SELECT * FROM judged_rows
    WHERE reason IS NULL
    QUALIFY count(*) OVER (PARTITION BY table_name, city_slug, snapshot_date, key_id, key_date) > 1
), contents AS (
    SELECT table_name, row_id, list([column_name, cell] ORDER BY column_name) AS cells
    FROM raw_cells SEMI JOIN repeated USING (table_name, row_id)
    WHERE column_name NOT IN if(table_name = 'calendar', ['listing_id', 'date'], ['id'])
    GROUP BY table_name, row_id
)
SELECT table_name, city_slug, snapshot_date, key_id, key_date, count(*) AS copies,
       count(DISTINCT coalesce(cells, [])) AS variants, min(row_id) AS kept_row_id
FROM repeated LEFT JOIN contents USING (table_name, row_id)
GROUP BY ALL
