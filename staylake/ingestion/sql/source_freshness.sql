WITH offered AS (
    SELECT city_slug, $date(snapshot_date) AS day FROM discover_snapshots
), newest AS (
    SELECT city_slug,
           (SELECT max(snapshot_date) FROM registry_state r
            WHERE r.city_slug = c.city_slug AND status = 'complete') AS newest_complete,
           (SELECT max(day) FROM offered o WHERE o.city_slug = c.city_slug) AS newest_offered
    FROM cities c
)
SELECT *, (SELECT count(*) FROM offered o
           WHERE o.city_slug = newest.city_slug
               AND day > coalesce(newest_complete, DATE '-infinity')) AS snapshots_behind,
       if(newest_offered < newest_complete, 0, newest_offered - newest_complete)::INTEGER
           AS days_behind
FROM newest
