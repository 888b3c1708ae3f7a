WITH raw AS (SELECT 'archive' AS source, * FROM reports_archive
             UNION ALL BY NAME SELECT 'current' AS source, * FROM reports_current),
     f AS (SELECT source, dr_no, list_filter([
        CASE WHEN date_rptd IS NOT NULL AND NOT coalesce((regexp_full_match(date_rptd, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)') AND try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL), false) THEN 'date_rptd' END,
        CASE WHEN date_occ IS NOT NULL AND NOT coalesce((regexp_full_match(date_occ, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)') AND try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL), false) THEN 'date_occ' END,
        CASE WHEN time_occ IS NOT NULL AND NOT coalesce((regexp_full_match(time_occ, '\s*-?\d+\s*') AND TRY_CAST(regexp_extract(time_occ, '-?\d+') AS INTEGER) IS NOT NULL), false) THEN 'time_occ' END,
        CASE WHEN area IS NOT NULL AND NOT coalesce((regexp_full_match(area, '\s*-?\d+\s*') AND TRY_CAST(regexp_extract(area, '-?\d+') AS INTEGER) IS NOT NULL), false) THEN 'area' END,
        CASE WHEN vict_age IS NOT NULL AND NOT coalesce((regexp_full_match(vict_age, '\s*-?\d+\s*') AND TRY_CAST(regexp_extract(vict_age, '-?\d+') AS INTEGER) IS NOT NULL), false) THEN 'vict_age' END,
        CASE WHEN lat IS NOT NULL AND NOT coalesce((regexp_full_match(lat, '\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*') AND TRY_CAST(regexp_extract(lat, '[-+]?(\d+(\.\d*)?|\.\d+)') AS DOUBLE) IS NOT NULL), false) THEN 'lat' END,
        CASE WHEN lon IS NOT NULL AND NOT coalesce((regexp_full_match(lon, '\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*') AND TRY_CAST(regexp_extract(lon, '[-+]?(\d+(\.\d*)?|\.\d+)') AS DOUBLE) IS NOT NULL), false) THEN 'lon' END
     ], lambda x: x IS NOT NULL) AS bad_columns FROM raw)
SELECT source, dr_no, bad_columns FROM f WHERE len(bad_columns) > 0
