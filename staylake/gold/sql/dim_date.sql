SELECT DISTINCT city_slug, snapshot_date::VARCHAR AS snapshot_date,
       last_scraped::VARCHAR AS date, strftime(last_scraped, '%Y%m%d')::INTEGER AS date_key,
       year(last_scraped)::INTEGER AS year, month(last_scraped)::INTEGER AS month,
       quarter(last_scraped)::INTEGER AS quarter,
       (dayofweek(last_scraped) + 1)::INTEGER AS day_of_week,
       day(last_scraped)::INTEGER AS day_of_month,
       weekofyear(last_scraped)::INTEGER AS week_of_year,
       isodow(last_scraped) >= 6 AS is_weekend, monthname(last_scraped) AS month_name,
       'Q' || quarter(last_scraped) AS quarter_name
FROM clean_listings
WHERE last_scraped IS NOT NULL
