SELECT row_id, $id(id) AS listing_id, $id(host_id) AS host_id,
       $integer(accommodates) AS accommodates, $integer(maximum_nights) AS maximum_nights,
       $decimal(bathrooms) AS bathrooms, $decimal(latitude) AS latitude, $money(price) AS price,
       $percent(host_response_rate) AS host_response_rate_pct
FROM raw_listings
