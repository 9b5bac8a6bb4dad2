WITH differences AS (
    SELECT city_slug, snapshot_date, sum(abs(a.total_listings - b.total_listings)) AS difference
    FROM host_performance a JOIN host_performance b USING (city_slug, snapshot_date)
    GROUP BY ALL
)
SELECT city_slug, snapshot_date::DATE AS snapshot_date, count(*) AS hosts,
       sum(total_listings)::BIGINT AS listings,
       sum(if(total_listings >= 2, total_listings, 0)) / sum(total_listings) AS multi_listing_share,
       sum(total_listings ** 2) / sum(total_listings) ** 2 AS hhi,
       difference / (2 * count(*) * sum(total_listings)) AS gini
FROM host_performance JOIN differences USING (city_slug, snapshot_date)
GROUP BY city_slug, snapshot_date, difference
