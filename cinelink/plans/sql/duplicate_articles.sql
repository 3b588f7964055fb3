SELECT title, url, abstract, count(*) AS copies FROM articles
GROUP BY title, url, abstract HAVING count(*) >= 2
