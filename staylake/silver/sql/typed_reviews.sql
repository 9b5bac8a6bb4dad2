SELECT city_slug, snapshot_date, $id(id) AS id, row_id, $id(listing_id) AS listing_id,
       $date(date) AS date, $id(reviewer_id) AS reviewer_id,
       trim(reviewer_name, ' ') AS reviewer_name,
       CASE WHEN trim(comments, ' ') <> '' THEN comments END AS comments
FROM raw_reviews
