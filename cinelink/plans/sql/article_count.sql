SELECT count(*) AS articles FROM articles
