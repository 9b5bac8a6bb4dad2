-- Every pair of a data test and a row of its model, and whether the row breaks the test.
WITH cells AS (
    SELECT 'stg_fact_listings' AS model, city_slug, snapshot_date, listing_id::VARCHAR AS member,
           '' AS judged_in,
           unnest(['fact_key', 'listing_id', 'neighbourhood']) AS column_name,
           unnest([fact_key, listing_id::VARCHAR, neighbourhood]) AS cell
    FROM stg_fact_listings
    UNION ALL
    SELECT 'stg_dim_property', city_slug, snapshot_date, listing_id::VARCHAR, '',
           unnest(['property_key', 'listing_id', 'price_tier']),
           unnest([property_key, listing_id::VARCHAR, price_tier])
    FROM stg_dim_property
    UNION ALL
    SELECT 'stg_dim_host', city_slug, snapshot_date, host_id::VARCHAR, city_slug || snapshot_date,
           unnest(['host_key', 'host_id']), unnest([host_key, host_id::VARCHAR])
    FROM stg_dim_host
    UNION ALL
    SELECT 'stg_dim_location', city_slug, snapshot_date, neighbourhood, city_slug || snapshot_date,
           unnest(['location_key', 'neighbourhood']), unnest([location_key, neighbourhood])
    FROM stg_dim_location
), suite AS (
    SELECT model, column_name, unnest(tests) AS test
    FROM (VALUES
        ('stg_fact_listings', 'fact_key', ['not_null', 'unique']),
        ('stg_fact_listings', 'listing_id', ['not_null']),
        ('stg_fact_listings', 'neighbourhood', ['not_null']),
        ('stg_dim_property', 'property_key', ['not_null', 'unique']),
        ('stg_dim_property', 'listing_id', ['not_null']),
        ('stg_dim_property', 'price_tier', ['accepted_values']),
        ('stg_dim_host', 'host_key', ['not_null', 'unique']),
        ('stg_dim_host', 'host_id', ['not_null']),
        ('stg_dim_location', 'location_key', ['not_null', 'unique']),
        ('stg_dim_location', 'neighbourhood', ['not_null'])
    ) AS tested(model, column_name, tests)
)
SELECT model, column_name, test, city_slug, snapshot_date, member, judged_in, cell,
       city_slug IS NOT NULL AND CASE test
           WHEN 'not_null' THEN cell IS NULL
           WHEN 'unique'
               THEN count(cell) OVER (PARTITION BY model, column_name, test, judged_in, cell) > 1
           ELSE cell NOT IN ('budget', 'mid-range', 'premium', 'luxury', 'unknown')
       END AS broken
FROM suite LEFT JOIN cells USING (model, column_name)
