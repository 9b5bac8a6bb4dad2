WITH RECURSIVE held AS (
    SELECT DISTINCT *
    FROM (SELECT id, $id(host_id) AS host_id FROM clean_listings)
    WHERE host_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.host_id, b.host_id AS other FROM held a JOIN held b USING (id)
), reached AS (
    SELECT host_id, host_id AS origin FROM held
    UNION
    SELECT other, origin FROM reached JOIN links USING (host_id) WHERE origin < other
), members AS (
    SELECT host_id, min(origin) AS network_id FROM reached GROUP BY host_id
), networks AS (
    SELECT network_id, count(DISTINCT host_id) AS network_hosts,
           count(DISTINCT id) AS network_listings
    FROM held JOIN members USING (host_id)
    GROUP BY network_id
)
SELECT host_id, network_id, network_hosts, network_listings, count(*) AS host_listings
FROM held JOIN members USING (host_id) JOIN networks USING (network_id)
GROUP BY ALL
