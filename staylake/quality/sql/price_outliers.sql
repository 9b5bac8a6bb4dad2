WITH typical AS (
    SELECT city_slug, snapshot_date,
           list(price ORDER BY price)[(count(*) + 1) // 2] AS typical_price
    FROM priced_listings
    WHERE price > 0 AND isfinite(price)
    GROUP BY city_slug, snapshot_date
)
SELECT city_slug, snapshot_date, listing_id, price, typical_price,
       CASE WHEN price <= 0 OR NOT isfinite(price) THEN 'impossible'
            WHEN price > 10 * typical_price THEN 'too_high'
            WHEN 10 * price < typical_price THEN 'too_low' END AS problem
FROM priced_listings LEFT JOIN typical USING (city_slug, snapshot_date)
WHERE problem IS NOT NULL
