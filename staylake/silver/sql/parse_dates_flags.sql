SELECT row_id, last_scraped, host_since, first_review, last_review,
       CASE WHEN host_since BETWEEN DATE '1900-01-01' AND DATE '2099-12-31'
            THEN strftime(host_since, '%Y-%m-%d') END AS host_since_text,
       strftime(last_scraped, '%Y%m%d')::INTEGER AS date_key,
       instant_bookable, has_availability, $flag(host_is_superhost) AS is_superhost
FROM typed_listings
