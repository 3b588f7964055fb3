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
), articles_keyed AS (
  SELECT title, url, abstract,
         trim(lower(replace(regexp_replace(replace(translate(regexp_replace(replace(title, 'Wikipedia: ', ''), '\(.*film\)', '', 'gs'), '!":;,.-', ''), '  ', ' '), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇')), ' ') AS title_key,
         coalesce(regexp_matches(title, '\(.*film\)', 's'), false) AS film_flag,
         TRY_CAST(NULLIF(regexp_extract(title, '\(([0-9]{4}) film\)', 1), '') AS INTEGER) AS year
  FROM articles
), articles_tiered AS (
  SELECT *, CASE WHEN film_flag AND year IS NOT NULL THEN 1 WHEN film_flag THEN 2 ELSE 3 END AS tier
  FROM articles_keyed
), top AS (
  SELECT id, replace(translate(trim(lower(replace(regexp_replace(title, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇')), ' '), '!":;,.-', ''), '  ', ' ') AS title_key, CAST(year(release_date) AS INTEGER) AS year, ratio
  FROM per_id WHERE rn = 1 ORDER BY ratio, id LIMIT 1000
), cand AS (
  SELECT t.id, a.tier, row_number() OVER (PARTITION BY t.id ORDER BY a.tier, a.url NULLS FIRST, a.abstract NULLS FIRST) AS rn
  FROM top t JOIN articles_tiered a ON a.title_key = t.title_key AND (a.tier <> 1 OR a.year = t.year)
), won AS (
  SELECT t.id, c.tier FROM top t LEFT JOIN cand c ON c.id = t.id AND c.rn = 1
), tiers AS (SELECT * FROM (VALUES (1), (2), (3), (NULL)) v(tier))
SELECT tiers.tier, (SELECT count(*) FROM won WHERE won.tier IS NOT DISTINCT FROM tiers.tier) AS films FROM tiers
