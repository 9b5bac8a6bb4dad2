SELECT city_slug, snapshot_date, neighbourhood, any_value(city) AS city,
       any_value(country) AS country, count(DISTINCT listing_id) AS total_listings,
       $mean(review_scores_rating, 2) AS avg_rating,
       $mean(review_scores_cleanliness, 2) AS avg_cleanliness_score,
       $mean(availability_365, 0) AS avg_availability_days,
       sum(number_of_reviews)::BIGINT AS total_reviews,
       count(*) FILTER (is_superhost) AS superhost_listings,
       $mean(superhost_points, 1) AS superhost_pct,
       count(*) FILTER (room_type = 'Entire home/apt') AS entire_home_listings,
       count(*) FILTER (room_type = 'Private room') AS private_room_listings,
       count(*) FILTER (room_type = 'Shared room') AS shared_room_listings
FROM (SELECT *, if(is_superhost, 100, 0) AS superhost_points FROM listing_enriched)
GROUP BY city_slug, snapshot_date, neighbourhood
