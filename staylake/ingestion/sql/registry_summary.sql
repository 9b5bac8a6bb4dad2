SELECT city_slug, status, count(*) AS snapshots, min(snapshot_date) AS oldest_snapshot,
       max(snapshot_date) AS newest_snapshot
FROM (SELECT unnest([city_slug, NULL]) AS city_slug, status, snapshot_date FROM registry_state)
GROUP BY city_slug, status
