WITH s AS (SELECT *, CASE WHEN revenue > 0 AND budget IS NOT NULL THEN TRY_CAST(CAST(CAST(budget AS DOUBLE) / CAST(revenue AS DOUBLE) AS VARCHAR) AS DECIMAL(15,4)) END AS ratio FROM films),
c AS (
  SELECT count(*) AS n_all,
         count(*) FILTER (WHERE id IS NOT NULL) AS n_id,
         count(*) FILTER (WHERE id IS NOT NULL AND budget >= 1000000 AND lower(CAST(budget AS VARCHAR)) NOT LIKE '%nan%') AS n_budget,
         count(*) FILTER (WHERE id IS NOT NULL AND budget >= 1000000 AND lower(CAST(budget AS VARCHAR)) NOT LIKE '%nan%'
                          AND revenue IS NOT NULL AND revenue <> 0) AS n_nonzero,
         count(*) FILTER (WHERE id IS NOT NULL AND budget >= 1000000 AND lower(CAST(budget AS VARCHAR)) NOT LIKE '%nan%'
                          AND revenue IS NOT NULL AND revenue <> 0 AND ratio < 1) AS n_profit,
         count(DISTINCT id) FILTER (WHERE id IS NOT NULL AND budget >= 1000000 AND lower(CAST(budget AS VARCHAR)) NOT LIKE '%nan%'
                          AND revenue IS NOT NULL AND revenue <> 0 AND ratio < 1) AS n_ids
  FROM s
)
SELECT 'all' AS stage, n_all AS films FROM c
UNION ALL SELECT 'with_id', n_id FROM c
UNION ALL SELECT 'min_budget', n_budget FROM c
UNION ALL SELECT 'nonzero', n_nonzero FROM c
UNION ALL SELECT 'profitable', n_profit FROM c
UNION ALL SELECT 'distinct_ids', n_ids FROM c
UNION ALL SELECT 'top', least(1000, n_ids) FROM c
