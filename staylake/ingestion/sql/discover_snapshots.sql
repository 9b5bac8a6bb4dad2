SELECT city_slug, snapshot_date,
       (row_number() OVER (PARTITION BY city_slug ORDER BY snapshot_date))::INTEGER AS date_rank,
       count(DISTINCT page_id) AS pages, min(fetched_at) AS first_fetched_at
FROM (
    SELECT city_slug, page_id, fetched_at,
           left(unnest(string_split(html, path)[2:]), 10) AS snapshot_date
    FROM index_pages
    JOIN (SELECT city_slug, url_country || '/' || url_region || '/' || url_city || '/' AS path
          FROM cities) ON contains(html, path)
)
WHERE regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
GROUP BY city_slug, snapshot_date
