WITH afterwards AS (
    SELECT *, ['downloaded', 'uploaded', 'processed', 'complete'] AS stages,
           last_value(if(applied, status, NULL) IGNORE NULLS)
               OVER (PARTITION BY city_slug, snapshot_date ORDER BY turn) AS status_after
    FROM ordered_marks
), around AS (
    SELECT *, lag(status_after) OVER (PARTITION BY city_slug, snapshot_date ORDER BY turn)
               AS status_before
    FROM afterwards
), ranked AS (
    SELECT *, list_position(stages, status)
               - coalesce(list_position(stages, status_before), 0) AS step
    FROM around
)
SELECT event_id, city_slug, snapshot_date, marked_at, status_before, status_after,
       CASE WHEN step IS NULL THEN 'unknown_status'
            WHEN NOT applied THEN 'no_entry'
            WHEN step = 0 THEN 'repeat'
            WHEN step < 0 THEN 'back'
            WHEN step = 1 THEN 'advance'
            ELSE 'skip' END AS outcome
FROM ranked
