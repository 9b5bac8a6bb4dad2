SELECT * EXCLUDE (host_response_rate, host_acceptance_rate, host_is_superhost,
                  host_has_profile_pic, host_identity_verified)
FROM dim_host
WHERE host_id IS NOT NULL
