SELECT i.vict_descent, l.label AS descent, count(*) AS victim_count
FROM incidents AS i LEFT JOIN descent_labels AS l ON l.code = i.vict_descent
WHERE i.vict_descent IS NOT NULL GROUP BY 1, 2
