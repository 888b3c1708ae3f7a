WITH r AS (SELECT DISTINCT dr_no, crm_cd, date_occ, lat, lon FROM incidents WHERE date_occ IS NOT NULL AND lat <> 0 AND lon <> 0),
     i AS (SELECT *, row_number() OVER () AS id FROM r),
     p AS (SELECT a.crm_cd, abs(a.date_occ - b.date_occ) AS days, a.lat = b.lat AND a.lon = b.lon AS same_point,
                  12742 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
                      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
           FROM i AS a JOIN i AS b ON a.crm_cd = b.crm_cd AND a.id < b.id AND a.dr_no <> b.dr_no),
     k AS (SELECT crm_cd, CASE WHEN same_point THEN 'same point' WHEN km <= 0.2 THEN 'to 200 m' WHEN km <= 0.4 THEN 'to 400 m' END AS distance_band,
                  CASE WHEN days <= 7 THEN '0-7' WHEN days <= 14 THEN '8-14' WHEN days <= 28 THEN '15-28' END AS day_band, count(*) AS n
           FROM p GROUP BY ALL),
     a AS (SELECT crm_cd, sum(n) AS every FROM k GROUP BY 1),
     d AS (SELECT crm_cd, distance_band, sum(n) AS near FROM k WHERE distance_band IS NOT NULL GROUP BY ALL),
     t AS (SELECT crm_cd, day_band, sum(n) AS soon FROM k WHERE day_band IS NOT NULL GROUP BY ALL)
SELECT crm_cd, distance_band, day_band, coalesce(n, 0) AS pairs, near::DOUBLE * soon / every AS expected_pairs,
       coalesce(n, 0) / expected_pairs AS risk_ratio
FROM d JOIN t USING (crm_cd) JOIN a USING (crm_cd) LEFT JOIN k USING (crm_cd, distance_band, day_band)
