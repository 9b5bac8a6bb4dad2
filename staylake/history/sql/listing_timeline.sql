-- The snapshots with clean listings, numbered and linked within their city.
SELECT *, lag(snapshot_date) OVER city AS previous_date, lead(snapshot_date) OVER city AS next_date,
       row_number() OVER city AS step
FROM (SELECT DISTINCT city_slug, snapshot_date FROM clean_listings)
WINDOW city AS (PARTITION BY city_slug ORDER BY snapshot_date)
