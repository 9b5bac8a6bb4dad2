WITH written AS (
    SELECT *, date_trunc('month', date)::DATE AS review_month,
           date_trunc('month', min(date) OVER (PARTITION BY reviewer_id)) AS first_month
    FROM newest_reviews
    WHERE date IS NOT NULL
), every_month AS (
    SELECT city_slug,
           unnest(generate_series(min(review_month), max(review_month), INTERVAL 1 MONTH))::DATE
               AS review_month
    FROM written
    GROUP BY city_slug
)
SELECT city_slug, review_month, count(id) AS reviews, count(DISTINCT listing_id) AS listings,
       count(DISTINCT reviewer_id) AS reviewers,
       count(DISTINCT reviewer_id) FILTER (review_month = first_month) AS new_reviewers,
       (sum(count(id)) OVER (PARTITION BY city_slug ORDER BY review_month
                             RANGE INTERVAL 11 MONTH PRECEDING))::BIGINT AS trailing_year_reviews
FROM every_month LEFT JOIN written USING (city_slug, review_month)
GROUP BY city_slug, review_month
