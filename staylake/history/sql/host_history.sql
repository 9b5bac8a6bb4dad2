SELECT city_slug, host_id, min(snapshot_date) AS valid_from,
       last(next_date ORDER BY step) AS valid_to, is_superhost, host_response_time,
       count(*) AS snapshots
FROM (
    SELECT t.*, host_id, is_superhost, host_response_time,
           step - row_number() OVER (
               PARTITION BY t.city_slug, host_id, is_superhost, host_response_time ORDER BY step
           ) AS run
    FROM dim_host h
    JOIN listing_timeline t ON t.city_slug = h.city_slug AND t.snapshot_date = h.snapshot_date::DATE
)
GROUP BY city_slug, host_id, is_superhost, host_response_time, run
