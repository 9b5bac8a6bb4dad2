SELECT * EXCLUDE (price, amenities) FROM dim_property WHERE listing_id IS NOT NULL
