-- Geocode rows with coordinates read as doubles; rows whose coordinates do not parse are dropped.
SELECT * FROM (
    SELECT
        CASE WHEN regexp_full_match(lat, '\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*')
             THEN TRY_CAST(regexp_extract(lat, '[-+]?(\d+(\.\d*)?|\.\d+)') AS DOUBLE) END AS g_lat,
        CASE WHEN regexp_full_match(lon, '\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*')
             THEN TRY_CAST(regexp_extract(lon, '[-+]?(\d+(\.\d*)?|\.\d+)') AS DOUBLE) END AS g_lon,
        zip_code
    FROM geocodes
) AS g
WHERE g_lat IS NOT NULL AND g_lon IS NOT NULL
