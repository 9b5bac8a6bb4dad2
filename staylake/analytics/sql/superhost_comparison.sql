SELECT city_slug, snapshot_date::DATE AS snapshot_date, price_tier,
       CASE is_superhost WHEN true THEN 'superhost' WHEN false THEN 'regular'
                         ELSE 'unknown' END AS host_group,
       count(*) AS listings,
       count(*) / sum(count(*)) OVER (PARTITION BY city_slug, snapshot_date, price_tier)
           AS tier_share,
       avg(review_scores_rating) AS avg_rating, avg(number_of_reviews) AS avg_reviews,
       avg(availability_365) AS avg_availability, avg(host_response_rate_pct) AS avg_response_rate
FROM listing_enriched
GROUP BY city_slug, snapshot_date, price_tier, is_superhost
