SELECT *
FROM clean_reviews
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC, city_slug) = 1
