WITH steps AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY city_slug ORDER BY snapshot_date)
               AS previous_date
    FROM (SELECT DISTINCT city_slug, snapshot_date FROM clean_calendar)
)
SELECT n.city_slug, n.snapshot_date, n.listing_id, s.previous_date, count(*) AS nights_compared,
       count(*) FILTER (o.available AND NOT n.available) AS nights_closed,
       count(*) FILTER (n.available AND NOT o.available) AS nights_reopened,
       count(*) FILTER (n.price <> o.price) AS nights_repriced,
       coalesce(sum(o.price) FILTER (o.available AND NOT n.available), 0) AS closed_value
FROM clean_calendar n
JOIN steps s ON s.city_slug = n.city_slug AND s.snapshot_date = n.snapshot_date
JOIN clean_calendar o
    ON o.city_slug = n.city_slug AND o.snapshot_date = s.previous_date
    AND o.listing_id = n.listing_id AND o.date = n.date
WHERE n.available IS NOT NULL AND o.available IS NOT NULL
GROUP BY ALL
