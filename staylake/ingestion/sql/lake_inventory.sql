SELECT coalesce(layer, 'other') AS layer, table_name, city_slug, snapshot_date, count(*) AS files,
       count(*) FILTER (o.size_bytes = 0) AS empty_files, sum(o.size_bytes)::BIGINT AS total_bytes,
       max(o.modified_at) AS last_modified
FROM lake_objects o LEFT JOIN data_files USING (object_key)
GROUP BY ALL
