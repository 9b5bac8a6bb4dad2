WITH versions AS (
    SELECT listing_id, valid_from, valid_to,
           unnest(['price_tier', 'property_type', 'room_type', 'accommodates', 'bedrooms'])
               AS attribute,
           unnest([price_tier, property_type, room_type, accommodates::VARCHAR, bedrooms::VARCHAR])
               AS cell
    FROM property_history
)
SELECT n.listing_id, n.valid_from AS changed_on, n.attribute, o.cell AS old_value,
       n.cell AS new_value, (n.valid_from - o.valid_from)::INTEGER AS days_since_version
FROM versions n
JOIN versions o
    ON o.listing_id = n.listing_id AND o.valid_to = n.valid_from AND o.attribute = n.attribute
WHERE o.cell IS DISTINCT FROM n.cell
