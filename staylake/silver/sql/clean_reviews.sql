SELECT *
FROM typed_reviews
WHERE id IS NOT NULL AND listing_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_slug, snapshot_date, id ORDER BY row_id) = 1
