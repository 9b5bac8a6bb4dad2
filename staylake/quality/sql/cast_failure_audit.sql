WITH parsed AS (
    SELECT table_name, kind, unnest(column_names) AS column_name
    FROM (VALUES
        ('listings', 'id', ['id']),
        ('listings', 'integer', ['accommodates', 'bedrooms', 'beds', 'minimum_nights',
                                 'maximum_nights', 'number_of_reviews']),
        ('listings', 'decimal', ['bathrooms', 'review_scores_rating', 'review_scores_cleanliness',
                                 'review_scores_location']),
        ('listings', 'money', ['price']),
        ('listings', 'flag', ['instant_bookable', 'has_availability']),
        ('listings', 'date', ['last_scraped', 'host_since', 'first_review', 'last_review']),
        ('calendar', 'id', ['listing_id']),
        ('calendar', 'integer', ['minimum_nights', 'maximum_nights']),
        ('calendar', 'money', ['price', 'adjusted_price']),
        ('calendar', 'flag', ['available']),
        ('calendar', 'date', ['date']),
        ('reviews', 'id', ['id', 'listing_id', 'reviewer_id']),
        ('reviews', 'date', ['date'])
    ) AS kinds(table_name, kind, column_names)
), spellings AS (
    SELECT city_slug, snapshot_date, table_name, column_name, kind, cell, count(*) AS times
    FROM raw_cells JOIN parsed USING (table_name, column_name)
    WHERE trim(cell, ' ') <> ''
    GROUP BY ALL
), judged AS (
    SELECT * EXCLUDE (kind), CASE kind
        WHEN 'id' THEN $id(cell) IS NULL
        WHEN 'integer' THEN $integer(cell) IS NULL
        WHEN 'decimal' THEN $decimal(cell) IS NULL
        WHEN 'money' THEN $money(cell) IS NULL
        WHEN 'flag' THEN $flag(cell) IS NULL
        ELSE $date(cell) IS NULL END AS failed
    FROM spellings
)
SELECT city_slug, snapshot_date, table_name, column_name,
       coalesce(sum(times), 0)::BIGINT AS present_values,
       coalesce(sum(times) FILTER (failed), 0)::BIGINT AS failed_values,
       first(cell ORDER BY times DESC, cell) FILTER (failed) AS top_failure,
       coalesce(max(times) FILTER (failed), 0) AS top_failure_count
FROM quality_metrics
JOIN parsed USING (table_name)
LEFT JOIN judged USING (city_slug, snapshot_date, table_name, column_name)
GROUP BY city_slug, snapshot_date, table_name, column_name
