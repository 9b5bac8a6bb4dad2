SELECT city_slug, snapshot_date, city, count(*) AS total_rows,
       count(review_scores_rating) AS rows_with_rating,
       count(neighbourhood) AS rows_with_neighbourhood,
       $mean(rating_points, 2) AS rating_completeness_pct,
       $mean(availability_365, 1) AS avg_availability, $mean(number_of_reviews, 1) AS avg_reviews
FROM (SELECT *, if(review_scores_rating IS NULL, 0, 100) AS rating_points FROM stg_fact_listings)
GROUP BY city_slug, snapshot_date, city
