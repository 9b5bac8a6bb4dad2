SELECT city_slug, snapshot_date, listing_id, count(*) AS priced_days,
       list(price ORDER BY price)[(count(*) + 1) // 2] AS price
FROM clean_calendar
WHERE available AND price IS NOT NULL
GROUP BY city_slug, snapshot_date, listing_id
