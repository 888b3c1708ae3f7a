WITH r AS (SELECT dr_no, area, upper(trim(regexp_replace(location, '\s+', ' ', 'g'))) AS address, lat, lon,
                  coalesce(lat <> 0 AND lon <> 0, false) AS located FROM incidents),
     p AS (SELECT area, address, lat, lon, count(DISTINCT dr_no) AS records FROM r
           WHERE located AND address <> '' AND area IS NOT NULL GROUP BY ALL),
     b AS (SELECT *, row_number() OVER (PARTITION BY area, address ORDER BY records DESC, lat, lon) AS place,
                  count(*) OVER (PARTITION BY area, address) AS candidates FROM p)
SELECT r.dr_no, r.area, r.address, b.lat, b.lon, coalesce(records, 0) AS supporting_records, coalesce(candidates, 0) AS candidate_points
FROM r LEFT JOIN b ON r.area = b.area AND r.address = b.address AND place = 1 WHERE NOT located
