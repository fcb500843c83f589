SELECT USRID, 'repeated' AS problem, count(*) AS occurrences FROM spine GROUP BY USRID HAVING count(*) > 1
UNION ALL
SELECT USRID, 'bad_flag' AS problem, count(*) AS occurrences FROM train_flg
WHERE FLAG IS NULL OR FLAG NOT IN (0, 1) GROUP BY USRID
