SELECT l.city_slug, l.snapshot_date, l.id AS listing_id, l.price AS listed_price,
       if(c.city_slug IS NULL, l.price, p.price) AS price,
       if(c.city_slug IS NULL, 'listing', 'calendar') AS price_source
FROM clean_listings l
LEFT JOIN (SELECT DISTINCT city_slug, snapshot_date FROM clean_calendar) c
    ON c.city_slug = l.city_slug AND c.snapshot_date = l.snapshot_date
LEFT JOIN calendar_price_lookup p
    ON p.city_slug = l.city_slug AND p.snapshot_date = l.snapshot_date AND p.listing_id = l.id
