SELECT city_slug, snapshot_date, host_id, h.host_name, h.is_superhost, h.host_since,
       h.host_response_rate_pct, h.host_acceptance_rate_pct,
       portfolio.* EXCLUDE (city_slug, snapshot_date, host_id)
FROM dim_host h
JOIN (
    SELECT city_slug, snapshot_date, host_id, any_value(city) AS city,
           count(DISTINCT listing_id) AS total_listings,
           $mean(review_scores_rating, 2) AS avg_rating,
           sum(number_of_reviews)::BIGINT AS total_reviews,
           $mean(availability_365, 0) AS avg_availability_days,
           max(accommodates) AS max_accommodates
    FROM listing_enriched
    GROUP BY city_slug, snapshot_date, host_id
) portfolio USING (city_slug, snapshot_date, host_id)
