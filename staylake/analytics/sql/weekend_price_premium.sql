SELECT city_slug, snapshot_date, room_type, count(*) AS listings,
       avg(on_weekdays) AS avg_weekday_price, avg(on_weekends) AS avg_weekend_price,
       avg(on_weekends / on_weekdays) AS avg_ratio
FROM (
    SELECT city_slug, snapshot_date, listing_id AS id,
           avg(price) FILTER (isodow(date) <= 5) AS on_weekdays,
           avg(price) FILTER (isodow(date) > 5) AS on_weekends
    FROM clean_calendar
    WHERE available AND price > 0 AND isfinite(price)
    GROUP BY ALL
)
JOIN clean_listings USING (city_slug, snapshot_date, id)
WHERE on_weekdays IS NOT NULL AND on_weekends IS NOT NULL
GROUP BY ALL
