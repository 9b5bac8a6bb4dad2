SELECT city_slug, snapshot_date, * EXCLUDE (city_slug, snapshot_date, landed_at) REPLACE (
    $id(id) AS id,
    $money(price) AS price,
    $integer(accommodates) AS accommodates,
    $integer(bedrooms) AS bedrooms,
    $integer(beds) AS beds,
    $integer(minimum_nights) AS minimum_nights,
    $integer(maximum_nights) AS maximum_nights,
    $integer(number_of_reviews) AS number_of_reviews,
    $decimal(bathrooms) AS bathrooms,
    $decimal(review_scores_rating) AS review_scores_rating,
    $decimal(review_scores_cleanliness) AS review_scores_cleanliness,
    $decimal(review_scores_location) AS review_scores_location,
    $flag(instant_bookable) AS instant_bookable,
    $flag(has_availability) AS has_availability,
    $date(last_scraped) AS last_scraped,
    $date(host_since) AS host_since,
    $date(first_review) AS first_review,
    $date(last_review) AS last_review,
    $title(neighbourhood_cleansed) AS neighbourhood_cleansed,
    trim(room_type, ' ') AS room_type,
    trim(property_type, ' ') AS property_type,
    CASE WHEN trim(host_name, ' ') <> '' THEN host_name END AS host_name
)
FROM raw_listings
