SELECT g_lat AS lat, g_lon AS lon, count(DISTINCT zip_code) AS zip_count, list_sort(list(DISTINCT zip_code)) AS zips
FROM geocodes_parsed WHERE zip_code IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT zip_code) >= 2
