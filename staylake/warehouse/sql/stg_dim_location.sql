SELECT * FROM dim_location WHERE neighbourhood IS NOT NULL
