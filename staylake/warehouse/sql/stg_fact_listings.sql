SELECT * EXCLUDE (price) FROM fact_listings WHERE listing_id IS NOT NULL
