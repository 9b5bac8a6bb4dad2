WITH written AS (
    SELECT city_slug, snapshot_date::VARCHAR AS snapshot_date, raw_row_count, clean_row_count
    FROM quality_metrics
    UNION ALL BY NAME SELECT city_slug, snapshot_date, fact_key FROM fact_listings
    UNION ALL BY NAME SELECT city_slug, snapshot_date, total_reviews, superhost_listings
                      FROM neighbourhood_summary
    UNION ALL BY NAME SELECT city_slug, snapshot_date, host_id FROM host_performance
    UNION ALL BY NAME SELECT city_slug, snapshot_date, version_id FROM property_history
)
SELECT city_slug, snapshot_date::DATE AS snapshot_date, sum(raw_row_count)::BIGINT AS raw_rows,
       sum(clean_row_count)::BIGINT AS silver_rows, count(fact_key) AS fact_rows,
       count(superhost_listings) AS neighbourhood_rows, count(host_id) AS host_rows,
       coalesce(sum(total_reviews), 0)::BIGINT AS total_reviews,
       coalesce(sum(superhost_listings), 0)::BIGINT AS superhost_listings,
       count(version_id) AS versions_opened
FROM written
GROUP BY ALL
