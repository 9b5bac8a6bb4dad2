SELECT city_slug, snapshot_date::VARCHAR AS snapshot_date, host_id,
       md5(host_id::VARCHAR) AS host_key, host_name,
       CASE WHEN host_since BETWEEN DATE '1900-01-01' AND DATE '2099-12-31'
            THEN host_since::VARCHAR END AS host_since,
       host_location, host_response_time, host_response_rate, host_acceptance_rate,
       host_is_superhost, host_total_listings_count, host_has_profile_pic, host_identity_verified,
       $flag(host_is_superhost) AS is_superhost,
       $percent(host_response_rate) AS host_response_rate_pct,
       $percent(host_acceptance_rate) AS host_acceptance_rate_pct
FROM (SELECT * REPLACE ($id(host_id) AS host_id) FROM clean_listings)
WHERE host_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_slug, snapshot_date, host_id ORDER BY row_id) = 1
