WITH scored AS (
  SELECT *, CASE WHEN revenue > 0 AND budget IS NOT NULL THEN TRY_CAST(CAST(CAST(budget AS DOUBLE) / CAST(revenue AS DOUBLE) AS VARCHAR) AS DECIMAL(15,4)) END AS ratio FROM films
), eligible AS (
  SELECT * FROM scored
  WHERE id IS NOT NULL AND budget >= 1000000 AND lower(CAST(budget AS VARCHAR)) NOT LIKE '%nan%'
    AND revenue IS NOT NULL AND revenue <> 0 AND ratio < 1
), per_id AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ratio, budget NULLS FIRST, revenue NULLS FIRST,
         release_date NULLS FIRST, title NULLS FIRST, production_companies NULLS FIRST, genres NULLS FIRST) AS rn
  FROM eligible
), top AS (
  SELECT id FROM per_id WHERE rn = 1 ORDER BY ratio, id LIMIT 1000
)
SELECT f.id, f.title FROM films f JOIN top USING (id)
