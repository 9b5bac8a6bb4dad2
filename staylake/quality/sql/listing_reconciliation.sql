WITH figures AS (
    SELECT city_slug, snapshot_date, listing_id, number_of_reviews AS stated_reviews,
           coalesce(reviews, no_reviews) AS counted_reviews,
           $integer(availability_30) AS stated_open_nights,
           coalesce(nights, no_nights) AS counted_open_nights
    FROM (SELECT *, id AS listing_id FROM clean_listings)
    LEFT JOIN (SELECT city_slug, snapshot_date, listing_id, count(*) AS reviews
               FROM clean_reviews GROUP BY ALL) USING (city_slug, snapshot_date, listing_id)
    LEFT JOIN (SELECT city_slug, snapshot_date, listing_id, count(*) AS nights
               FROM clean_calendar
               WHERE available AND date BETWEEN snapshot_date AND snapshot_date + 29
               GROUP BY ALL) USING (city_slug, snapshot_date, listing_id)
    LEFT JOIN (SELECT DISTINCT city_slug, snapshot_date, 0 AS no_reviews FROM clean_reviews)
        USING (city_slug, snapshot_date)
    LEFT JOIN (SELECT DISTINCT city_slug, snapshot_date, 0 AS no_nights FROM clean_calendar)
        USING (city_slug, snapshot_date)
)
SELECT city_slug, snapshot_date, listing_id, stated_reviews, counted_reviews,
       stated_reviews = counted_reviews AS reviews_agree, stated_open_nights, counted_open_nights,
       stated_open_nights = counted_open_nights AS nights_agree
FROM figures
