SELECT * EXCLUDE (day_of_month, week_of_year) FROM dim_date
