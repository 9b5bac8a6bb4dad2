SELECT *
FROM (
    SELECT unnest(['2025-03-31', '2025-08-15', '2025-12-31', '2026-06-30'])::DATE AS as_of,
           listing_id, version_id, valid_from, valid_to, price_tier, property_type, room_type,
           accommodates, bedrooms
    FROM property_history
)
WHERE valid_from <= as_of
QUALIFY valid_from = max(valid_from) OVER (PARTITION BY as_of, listing_id)
