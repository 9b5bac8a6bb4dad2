WITH open_nights AS (
    SELECT *, lag(date) OVER (PARTITION BY city_slug, snapshot_date, listing_id ORDER BY date)
               IS DISTINCT FROM date - 1 AS starts_run
    FROM clean_calendar
    WHERE available
), in_runs AS (
    SELECT *, max(if(starts_run, date, NULL))
               OVER (PARTITION BY city_slug, snapshot_date, listing_id ORDER BY date) AS first_night
    FROM open_nights
)
SELECT city_slug, snapshot_date, listing_id, first_night, max(date) AS last_night,
       count(*) AS nights, if(bool_or(price IS NULL), NULL, sum(price)) AS total_price,
       NOT coalesce(max(minimum_nights) FILTER (starts_run) > count(*), false) AS bookable
FROM in_runs
GROUP BY city_slug, snapshot_date, listing_id, first_night
