WITH cells AS (
    SELECT city_slug, snapshot_date::DATE AS snapshot_date,
           unnest(['price_tier', 'property_type', 'room_type', 'accommodates', 'bedrooms'])
               AS column_name,
           unnest([price_tier, property_type, room_type, accommodates::VARCHAR, bedrooms::VARCHAR])
               AS cell
    FROM dim_property
), shares AS (
    SELECT *, count(*) / sum(count(*)) OVER (PARTITION BY city_slug, snapshot_date, column_name)
               AS share
    FROM cells
    GROUP BY city_slug, snapshot_date, column_name, cell
), gains AS (
    SELECT t.city_slug, t.snapshot_date, column_name, previous_date, cell,
           sum(if(s.snapshot_date = t.snapshot_date, share, -share)) AS gain
    FROM listing_timeline t
    JOIN shares s
        ON s.city_slug = t.city_slug AND s.snapshot_date IN (t.snapshot_date, t.previous_date)
    WHERE previous_date IS NOT NULL
    GROUP BY ALL
)
SELECT city_slug, snapshot_date, column_name, previous_date,
       sum(greatest(gain, 0)) AS shifted_share,
       first(cell ORDER BY gain DESC, cell DESC NULLS LAST) AS rising_value,
       max(gain) AS rising_share
FROM gains
GROUP BY ALL
