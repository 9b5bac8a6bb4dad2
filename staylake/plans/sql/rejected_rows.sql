SELECT table_name, row_id, city_slug, snapshot_date, reason, NULL::BIGINT AS kept_row_id
FROM judged_rows
WHERE reason IS NOT NULL
UNION ALL
SELECT table_name, row_id, city_slug, snapshot_date, 'duplicate', min(row_id) OVER same_key AS kept
FROM judged_rows
WHERE reason IS NULL
WINDOW same_key AS (PARTITION BY table_name, city_slug, snapshot_date, key_id, key_date)
QUALIFY row_id > kept
