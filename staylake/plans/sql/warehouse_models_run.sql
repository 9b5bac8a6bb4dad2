SELECT 'stg_dim_date' AS model, 'staging' AS schema_name, 'view' AS materialized,
       count(*) AS row_count FROM stg_dim_date
UNION ALL SELECT 'stg_dim_host', 'staging', 'view', count(*) FROM stg_dim_host
UNION ALL SELECT 'stg_dim_location', 'staging', 'view', count(*) FROM stg_dim_location
UNION ALL SELECT 'stg_dim_property', 'staging', 'view', count(*) FROM stg_dim_property
UNION ALL SELECT 'stg_fact_listings', 'staging', 'view', count(*) FROM stg_fact_listings
UNION ALL SELECT 'int_listing_enriched', 'intermediate', 'view', count(*) FROM listing_enriched
UNION ALL SELECT 'mart_neighbourhood_summary', 'gold', 'table', count(*) FROM neighbourhood_summary
UNION ALL SELECT 'mart_host_performance', 'gold', 'table', count(*) FROM host_performance
UNION ALL SELECT 'dq_metrics_summary', 'monitoring', 'table', count(*) FROM dq_metrics_summary
