SELECT *
FROM typed_calendar
WHERE listing_id IS NOT NULL AND date IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY city_slug, snapshot_date, listing_id, date)
