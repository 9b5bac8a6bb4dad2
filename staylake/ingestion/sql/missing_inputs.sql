WITH expected AS (
    SELECT city_slug, snapshot_date, layer,
           unnest(if(layer = 'gold',
                     ['dim_date', 'dim_host', 'dim_location', 'dim_property', 'fact_listings'],
                     ['listings', 'calendar', 'reviews'])) AS table_name
    FROM (
        SELECT *, unnest(CASE status WHEN 'uploaded' THEN ['bronze']
                                     WHEN 'processed' THEN ['bronze', 'silver']
                                     WHEN 'complete' THEN ['bronze', 'silver', 'gold'] END) AS layer
        FROM registry_state
    )
)
SELECT *, NOT EXISTS (
    SELECT 1 FROM data_files f WHERE f.city_slug = e.city_slug AND f.snapshot_date = e.snapshot_date
) AS snapshot_absent
FROM expected e ANTI JOIN data_files USING (city_slug, snapshot_date, layer, table_name)
