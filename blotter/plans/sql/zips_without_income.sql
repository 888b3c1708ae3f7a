SELECT zip_code, count(*) AS incident_count FROM (SELECT i.*, g.zip_code FROM incidents AS i JOIN geocodes_parsed AS g ON g.g_lat = i.lat AND g.g_lon = i.lon) AS z
WHERE zip_code IS NOT NULL
  AND zip_code NOT IN (SELECT zip_code FROM income_parsed WHERE median_income IS NOT NULL AND zip_code IS NOT NULL)
GROUP BY 1
