WITH counts AS (
    SELECT city_slug, snapshot_date, table_name, count(*) AS raw_row_count,
           count(DISTINCT (key_id, key_date)) FILTER (reason IS NULL) AS clean_row_count
    FROM judged_rows
    GROUP BY city_slug, snapshot_date, table_name
)
SELECT *, raw_row_count - clean_row_count AS dropped_rows,
       round_even(10000 * (raw_row_count - clean_row_count) / raw_row_count, 0) / 10000 AS drop_rate
FROM counts
