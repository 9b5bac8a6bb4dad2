SELECT city_slug, snapshot_date, previous_date, count(*) FILTER (present) AS listings,
       count(*) FILTER (list_min(seen) = snapshot_date) AS new_listings,
       count(*) FILTER (present AND NOT was_present AND list_min(seen) < snapshot_date)
           AS returned_listings,
       count(*) FILTER (present AND was_present) AS retained_listings,
       count(*) FILTER (was_present AND NOT present) AS gone_listings
FROM (
    SELECT *, list_contains(seen, snapshot_date) AS present,
           coalesce(list_contains(seen, previous_date), false) AS was_present
    FROM listing_timeline
    JOIN (SELECT city_slug, id, list(snapshot_date) AS seen FROM clean_listings GROUP BY ALL)
        USING (city_slug)
)
GROUP BY city_slug, snapshot_date, previous_date
