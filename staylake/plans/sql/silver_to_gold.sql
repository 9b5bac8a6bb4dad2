WITH written AS (
    SELECT 'date' AS kind, city_slug, snapshot_date, NULL::DOUBLE AS price FROM dim_date
    UNION ALL SELECT 'host', city_slug, snapshot_date, NULL FROM dim_host
    UNION ALL SELECT 'location', city_slug, snapshot_date, NULL FROM dim_location
    UNION ALL SELECT 'property', city_slug, snapshot_date, NULL FROM dim_property
    UNION ALL SELECT 'fact', city_slug, snapshot_date, price FROM fact_listings
)
SELECT city_slug, snapshot_date, price_source,
       count(*) FILTER (kind = 'date') AS date_rows,
       count(*) FILTER (kind = 'host') AS host_rows,
       count(*) FILTER (kind = 'location') AS location_rows,
       count(*) FILTER (kind = 'property') AS property_rows,
       count(*) FILTER (kind = 'fact') AS fact_rows,
       count(price) AS priced_facts, sum(price) AS price_sum
FROM written
JOIN (SELECT DISTINCT city_slug, snapshot_date::VARCHAR AS snapshot_date, price_source
      FROM priced_listings) USING (city_slug, snapshot_date)
GROUP BY ALL
