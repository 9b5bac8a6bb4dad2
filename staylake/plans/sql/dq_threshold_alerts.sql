WITH measured AS (
    SELECT city_slug, snapshot_date, table_name, unnest(['clean_row_count', 'drop_rate']) AS metric,
           NULL::VARCHAR AS measured_column,
           unnest([clean_row_count::DOUBLE, dropped_rows / raw_row_count]) AS observed
    FROM quality_metrics
    UNION ALL
    SELECT city_slug, snapshot_date, table_name, 'null_rate', column_name, null_rate FROM null_rates
), judged AS (
    SELECT *, CASE WHEN NOT isnan(min_value) AND observed < min_value THEN 'below'
                   WHEN NOT isnan(max_value) AND observed > max_value THEN 'above' END AS breach
    FROM measured JOIN dq_thresholds USING (table_name, metric)
    WHERE metric <> 'null_rate' OR measured_column = column_name
)
SELECT rule_id, city_slug, snapshot_date, table_name, metric, column_name, observed, breach,
       if(breach = 'below', min_value, max_value) AS bound
FROM judged
WHERE breach IS NOT NULL
