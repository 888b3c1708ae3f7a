WITH s AS (SELECT fid, TRY_CAST(trim(prec) AS INTEGER) AS prec, division, TRY_CAST(y AS DOUBLE) AS s_lat, TRY_CAST(x AS DOUBLE) AS s_lon
           FROM police_stations WHERE TRY_CAST(y AS DOUBLE) IS NOT NULL AND TRY_CAST(x AS DOUBLE) IS NOT NULL),
     d AS (SELECT area, rpt_dist_no, fid, prec, division, count(*) AS incidents,
                  avg(12742 * asin(sqrt(least(1, pow(sin(radians(s_lat - lat) / 2), 2)
                      + cos(radians(lat)) * cos(radians(s_lat)) * pow(sin(radians(s_lon - lon) / 2), 2))))) AS km
           FROM incidents CROSS JOIN s WHERE area IS NOT NULL AND lat <> 0 AND lon <> 0 GROUP BY ALL),
     m AS (SELECT *, min(km) OVER (PARTITION BY area, rpt_dist_no) AS least FROM d),
     o AS (SELECT *, row_number() OVER (PARTITION BY area, rpt_dist_no
                  ORDER BY km - least >= 1e-9, coalesce(prec = area, false) DESC, prec NULLS LAST, fid) AS place,
                  min(CASE WHEN prec = area THEN km END) OVER (PARTITION BY area, rpt_dist_no) AS own_km FROM m)
SELECT area, rpt_dist_no, incidents, own_km, prec AS best_prec, division AS best_division, km AS best_km FROM o WHERE place = 1
