SELECT model, column_name, test, city_slug, snapshot_date, member, cell AS failing_value
FROM data_test_cases
WHERE broken
