SELECT city_slug, snapshot_date, $id(listing_id) AS listing_id, $date(date) AS date, row_id,
       $flag(available) AS available, $money(price) AS price,
       $money(adjusted_price) AS adjusted_price, $integer(minimum_nights) AS minimum_nights,
       $integer(maximum_nights) AS maximum_nights
FROM raw_calendar
