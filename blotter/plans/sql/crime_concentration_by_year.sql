WITH a AS (SELECT year(date_rptd) AS year, upper(trim(regexp_replace(location, '\s+', ' ', 'g'))) AS address, count(*) AS n
           FROM incidents WHERE date_rptd IS NOT NULL GROUP BY ALL HAVING address <> ''),
     r AS (SELECT *, sum(n) OVER (PARTITION BY year ORDER BY n DESC, address ROWS UNBOUNDED PRECEDING) AS upto,
                  row_number() OVER (PARTITION BY year ORDER BY n DESC, address) AS place FROM a),
     t AS (SELECT year, sum(n) AS incidents, count(*) AS addresses FROM a GROUP BY 1)
SELECT *, half_addresses / addresses AS half_share
FROM (SELECT year, incidents, addresses, min(place) AS half_addresses FROM r JOIN t USING (year) WHERE 2 * upto >= incidents GROUP BY ALL)
