SELECT *, failures = 0 AS passed
FROM (
    SELECT model, column_name, test,
           if(test = 'not_null', count(*) FILTER (broken),
              count(DISTINCT judged_in || '/' || cell) FILTER (broken)) AS failures
    FROM data_test_cases
    GROUP BY model, column_name, test
)
