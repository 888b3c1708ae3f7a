WITH m AS (SELECT i.area,
                  coalesce(i.lat <> 0 AND i.lon <> 0, false) AS located,
                  EXISTS (SELECT 1 FROM geocodes_parsed AS g WHERE g.g_lat = i.lat AND g.g_lon = i.lon) AS matched
           FROM incidents AS i),
     a AS (SELECT area, count(*) AS incidents, count(*) FILTER (WHERE NOT located) AS unlocated_count,
                  count(*) FILTER (WHERE located AND NOT matched) AS unmatched_count FROM m GROUP BY 1)
SELECT *, CASE WHEN incidents - unlocated_count > 0 THEN unmatched_count / (incidents - unlocated_count) END
          AS unmatched_share
FROM a
