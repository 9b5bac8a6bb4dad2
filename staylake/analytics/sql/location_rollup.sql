SELECT CASE grouping(country, city_slug, neighbourhood)
           WHEN 0 THEN 'neighbourhood' WHEN 1 THEN 'city' WHEN 3 THEN 'country' ELSE 'total'
       END AS level,
       country, city_slug, neighbourhood, count(DISTINCT listing_id) AS listings,
       count(DISTINCT host_key) AS hosts, avg(review_scores_rating) AS avg_rating,
       sum(number_of_reviews)::BIGINT AS total_reviews
FROM (
    SELECT f.*, coalesce(c.country, 'unknown') AS country
    FROM fact_listings f LEFT JOIN cities c USING (city_slug)
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY city_slug)
)
GROUP BY ROLLUP (country, city_slug, neighbourhood)
HAVING count(*) > 0
