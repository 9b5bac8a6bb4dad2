-- The objects that are data files, with the place that their key names.
WITH segments AS (
    SELECT *, string_split(object_key, '/') AS part,
           ends_with(object_key, '.parquet')
               AND left(string_split(object_key, '/')[-1], 1) NOT IN ('.', '_') AS is_parquet
    FROM lake_objects
), placed AS (
    SELECT *, CASE
        WHEN part[1] = 'raw' AND len(part) = 4 AND ends_with(object_key, '.csv')
            THEN ['bronze', left(part[4], -4), part[2], part[3]]
        WHEN part[1] = 'cleaned' AND len(part) = 5 AND is_parquet
            THEN ['silver', part[4], part[2], part[3]]
        WHEN starts_with(object_key, 'star_schema/table=') AND len(part) = 5 AND is_parquet
            THEN ['gold', part[2][7:], part[3], part[4]]
        END AS place
    FROM segments
)
SELECT object_key, size_bytes, modified_at, part[-1] AS file_name, place[1] AS layer,
       place[2] AS table_name, place[3][6:] AS city_slug,
       TRY_CAST(place[4][15:] AS DATE) AS snapshot_date
FROM placed
WHERE place[2] <> '' AND starts_with(place[3], 'city=') AND place[3] <> 'city='
    AND regexp_full_match(place[4], 'snapshot_date=[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_CAST(place[4][15:] AS DATE) IS NOT NULL
