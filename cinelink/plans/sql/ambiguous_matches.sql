WITH triples AS (
  SELECT DISTINCT id, replace(translate(trim(lower(replace(regexp_replace(title, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇')), ' '), '!":;,.-', ''), '  ', ' ') AS title_key, CAST(year(release_date) AS INTEGER) AS year
  FROM films WHERE id IS NOT NULL
), articles_keyed AS (
  SELECT title, url, abstract,
         trim(lower(replace(regexp_replace(replace(translate(regexp_replace(replace(title, 'Wikipedia: ', ''), '\(.*film\)', '', 'gs'), '!":;,.-', ''), '  ', ' '), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇')), ' ') AS title_key,
         coalesce(regexp_matches(title, '\(.*film\)', 's'), false) AS film_flag,
         TRY_CAST(NULLIF(regexp_extract(title, '\(([0-9]{4}) film\)', 1), '') AS INTEGER) AS year
  FROM articles
), articles_tiered AS (
  SELECT *, CASE WHEN film_flag AND year IS NOT NULL THEN 1 WHEN film_flag THEN 2 ELSE 3 END AS tier
  FROM articles_keyed
),
tier1 AS (
  SELECT t.id, t.title_key, t.year, a.url, a.abstract,
         row_number() OVER (PARTITION BY t.id, t.title_key, t.year ORDER BY a.url NULLS FIRST, a.abstract NULLS FIRST) AS rn
  FROM triples t JOIN articles_tiered a ON a.tier = 1 AND a.title_key = t.title_key AND a.year = t.year
), miss1 AS (
  SELECT * FROM triples t WHERE NOT EXISTS (
    SELECT 1 FROM tier1 m WHERE m.id = t.id AND m.title_key = t.title_key AND m.year IS NOT DISTINCT FROM t.year)
), tier2 AS (
  SELECT t.id, t.title_key, t.year, a.url, a.abstract,
         row_number() OVER (PARTITION BY t.id, t.title_key, t.year ORDER BY a.url NULLS FIRST, a.abstract NULLS FIRST) AS rn
  FROM miss1 t JOIN articles_tiered a ON a.tier = 2 AND a.title_key = t.title_key
), miss2 AS (
  SELECT * FROM miss1 t WHERE NOT EXISTS (
    SELECT 1 FROM tier2 m WHERE m.id = t.id AND m.title_key = t.title_key AND m.year IS NOT DISTINCT FROM t.year)
), tier3 AS (
  SELECT t.id, t.title_key, t.year, a.url, a.abstract,
         row_number() OVER (PARTITION BY t.id, t.title_key, t.year ORDER BY a.url NULLS FIRST, a.abstract NULLS FIRST) AS rn
  FROM miss2 t JOIN articles_tiered a ON a.tier = 3 AND a.title_key = t.title_key
), linked AS (
  SELECT id, title_key, year, 1 AS tier, url, abstract FROM tier1 WHERE rn = 1
  UNION ALL SELECT id, title_key, year, 2, url, abstract FROM tier2 WHERE rn = 1
  UNION ALL SELECT id, title_key, year, 3, url, abstract FROM tier3 WHERE rn = 1
  UNION ALL SELECT id, title_key, year, NULL, NULL, NULL FROM miss2 t WHERE NOT EXISTS (
    SELECT 1 FROM tier3 m WHERE m.id = t.id AND m.title_key = t.title_key AND m.year IS NOT DISTINCT FROM t.year)
), cands AS (
  SELECT l.id, l.title_key, l.year, l.tier, a.url
  FROM linked l JOIN articles_tiered a ON a.tier = l.tier AND a.title_key = l.title_key
   AND (l.tier <> 1 OR a.year = l.year)
)
SELECT id, title_key, year, tier, count(DISTINCT url) + max(CASE WHEN url IS NULL THEN 1 ELSE 0 END) AS candidates
FROM cands GROUP BY id, title_key, year, tier
HAVING count(DISTINCT url) + max(CASE WHEN url IS NULL THEN 1 ELSE 0 END) >= 2
