SELECT id AS review_id, city_slug, listing_id, date AS review_date, reviewer_id, comments,
       first_seen, last_seen, edited, latest > last_seen AS vanished
FROM newest_reviews
JOIN (
    SELECT id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
           count(DISTINCT [comments]) > 1 AS edited
    FROM clean_reviews GROUP BY id
) USING (id)
JOIN (SELECT city_slug, max(snapshot_date) AS latest FROM clean_reviews GROUP BY city_slug)
    USING (city_slug)
