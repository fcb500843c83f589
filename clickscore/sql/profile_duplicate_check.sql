SELECT USRID, count(*) AS copies, count(DISTINCT p) > 1 AS conflicting
FROM (SELECT USRID, profiles AS p FROM profiles) GROUP BY USRID HAVING count(*) >= 2
