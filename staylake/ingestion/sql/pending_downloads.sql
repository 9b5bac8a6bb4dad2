SELECT city_slug, snapshot_date, file_name,
       concat_ws('/', 'https://data.example.org', url_country, url_region, url_city,
                 snapshot_date, 'data', file_name) AS url,
       status AS registry_status
FROM (SELECT *, unnest(['listings.csv.gz', 'calendar.csv.gz', 'reviews.csv.gz']) AS file_name
      FROM discover_snapshots)
JOIN cities USING (city_slug)
LEFT JOIN (SELECT city_slug, snapshot_date::VARCHAR AS snapshot_date, status FROM registry_state)
    USING (city_slug, snapshot_date)
WHERE status IS NULL OR status = 'downloaded'
