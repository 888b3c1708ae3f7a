SELECT area,
       count(*) FILTER (WHERE part_of_day = 'morning') AS morning,
       count(*) FILTER (WHERE part_of_day = 'afternoon') AS afternoon,
       count(*) FILTER (WHERE part_of_day = 'evening') AS evening,
       count(*) FILTER (WHERE part_of_day = 'night') AS night
FROM incident_parts GROUP BY area
