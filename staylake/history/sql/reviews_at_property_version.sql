SELECT r.id AS review_id, r.listing_id, r.date AS review_date, version_id, valid_from, price_tier,
       room_type, accommodates
FROM newest_reviews r
LEFT JOIN property_history h
    ON h.listing_id = r.listing_id AND r.date >= valid_from
    AND r.date < coalesce(valid_to, DATE 'infinity')
