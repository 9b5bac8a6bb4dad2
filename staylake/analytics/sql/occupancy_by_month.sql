SELECT c.city_slug, c.snapshot_date, neighbourhood_cleansed AS neighbourhood,
       date_trunc('month', date)::DATE AS stay_month, count(DISTINCT listing_id) AS listings,
       count(*) AS nights, count(*) FILTER (NOT available) AS unavailable_nights,
       count(*) FILTER (NOT available) / count(*) AS occupancy,
       avg(c.price) FILTER (available) AS avg_open_price,
       coalesce(sum(c.price) FILTER (NOT available), 0) AS unavailable_value
FROM clean_calendar c
LEFT JOIN clean_listings l
    ON l.city_slug = c.city_slug AND l.snapshot_date = c.snapshot_date AND l.id = c.listing_id
WHERE available IS NOT NULL
GROUP BY ALL
