SELECT trim(line, E' \t\r\n') AS line, count(*) AS copies FROM captured GROUP BY 1
