SELECT *
FROM typed_listings
WHERE id IS NOT NULL AND (price IS NULL OR price BETWEEN 0 AND 10000)
QUALIFY row_number() OVER (PARTITION BY city_slug, snapshot_date, id ORDER BY row_id) = 1
