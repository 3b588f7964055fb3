SELECT id, budget, revenue, ratio, ratio < 1 AS profit, CAST(year(release_date) AS INTEGER) AS year
FROM (SELECT *, CASE WHEN revenue > 0 AND budget IS NOT NULL THEN TRY_CAST(CAST(CAST(budget AS DOUBLE) / CAST(revenue AS DOUBLE) AS VARCHAR) AS DECIMAL(15,4)) END AS ratio FROM films)
