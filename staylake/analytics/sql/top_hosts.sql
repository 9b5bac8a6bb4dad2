SELECT city_slug, snapshot_date::DATE AS snapshot_date,
       (row_number() OVER (PARTITION BY city_slug, snapshot_date
                           ORDER BY total_listings DESC, total_reviews DESC NULLS LAST, host_id)
       )::INTEGER AS host_rank,
       host_id, host_name, is_superhost, total_listings, total_reviews,
       total_listings / facts AS listing_share
FROM host_performance
JOIN (SELECT city_slug, snapshot_date, count(*) AS facts FROM fact_listings GROUP BY ALL)
    USING (city_slug, snapshot_date)
QUALIFY host_rank <= 10
