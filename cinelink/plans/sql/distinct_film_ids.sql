SELECT count(*) AS ids FROM (SELECT DISTINCT id FROM films)
