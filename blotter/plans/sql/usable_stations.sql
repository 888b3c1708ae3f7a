-- Police stations with integer precinct and numeric coordinates; unparsable coordinates are NULL.
SELECT
    CASE WHEN regexp_full_match(prec, '\s*-?\d+\s*') THEN TRY_CAST(regexp_extract(prec, '-?\d+') AS INTEGER) END AS prec,
    division,
    CASE WHEN regexp_full_match(y, '\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*')
         THEN TRY_CAST(regexp_extract(y, '[-+]?(\d+(\.\d*)?|\.\d+)') AS DOUBLE) END AS station_lat,
    CASE WHEN regexp_full_match(x, '\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*')
         THEN TRY_CAST(regexp_extract(x, '[-+]?(\d+(\.\d*)?|\.\d+)') AS DOUBLE) END AS station_lon
FROM police_stations
