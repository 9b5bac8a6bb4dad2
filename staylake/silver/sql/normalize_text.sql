SELECT row_id, neighbourhood_cleansed AS neighbourhood, room_type, property_type, host_name
FROM typed_listings
