SELECT city_slug, snapshot_date, arg_max(status, turn) AS status,
       max(marked_at) FILTER (status = 'downloaded') AS downloaded_at,
       max(marked_at) FILTER (status = 'uploaded') AS uploaded_at,
       max(marked_at) FILTER (status = 'processed') AS processed_at,
       max(marked_at) FILTER (status = 'complete') AS completed_at
FROM ordered_marks mark
WHERE applied AND NOT EXISTS (
    SELECT 1 FROM ordered_marks later
    WHERE later.city_slug = mark.city_slug AND later.snapshot_date = mark.snapshot_date
        AND later.turn > mark.turn AND later.status = 'downloaded'
)
GROUP BY city_slug, snapshot_date
