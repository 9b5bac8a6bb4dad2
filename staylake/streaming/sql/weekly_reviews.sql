SELECT city_slug, (date - (isodow(date) - 1)::INTEGER) AS week_start, count(*) AS deliveries,
       count(DISTINCT id) AS reviews, count(DISTINCT listing_id) AS listings
FROM typed_reviews
WHERE id IS NOT NULL AND listing_id IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
