-- Each distinct mark with its turn in its snapshot, and whether it takes effect.
SELECT *, row_number() OVER so_far AS turn,
       status IN ('downloaded', 'uploaded', 'processed', 'complete')
           AND bool_or(status IN ('downloaded', 'uploaded')) OVER so_far AS applied
FROM (SELECT DISTINCT * FROM registry_events)
WINDOW so_far AS (PARTITION BY city_slug, snapshot_date ORDER BY marked_at, event_id)
