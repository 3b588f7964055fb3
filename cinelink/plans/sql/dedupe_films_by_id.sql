SELECT id, title, budget, revenue, ratio FROM (
  SELECT id, title, budget, revenue, ratio,
         row_number() OVER (PARTITION BY id ORDER BY ratio IS NULL, ratio, budget NULLS FIRST,
                            revenue NULLS FIRST, title NULLS FIRST) AS rn
  FROM (SELECT *, CASE WHEN revenue > 0 AND budget IS NOT NULL THEN TRY_CAST(CAST(CAST(budget AS DOUBLE) / CAST(revenue AS DOUBLE) AS VARCHAR) AS DECIMAL(15,4)) END AS ratio FROM films WHERE id IS NOT NULL)
) WHERE rn = 1
