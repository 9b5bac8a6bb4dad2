SELECT object_key, layer, table_name, city_slug, snapshot_date, write_id,
       first_value(write_id) OVER (PARTITION BY layer, table_name, city_slug, snapshot_date
                                   ORDER BY modified_at DESC, write_id DESC) AS current_write_id,
       size_bytes
FROM (SELECT *, regexp_extract(file_name, '[0-9a-f]{32}') AS write_id FROM data_files)
WHERE layer <> 'bronze' AND write_id <> ''
QUALIFY write_id <> current_write_id
