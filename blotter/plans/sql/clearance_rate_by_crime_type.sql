SELECT crm_cd, count(*) AS incidents, count(*) FILTER (WHERE status IN ('AA', 'JA')) AS arrests,
       count(*) FILTER (WHERE status IN ('AA', 'JA')) / count(*) AS arrest_rate
FROM incidents GROUP BY 1
