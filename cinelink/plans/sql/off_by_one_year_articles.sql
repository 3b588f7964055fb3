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
exact AS (
  SELECT DISTINCT t.id, t.title_key, t.year FROM triples t
  JOIN articles_tiered a ON a.tier = 1 AND a.title_key = t.title_key AND a.year = t.year
), near AS (
  SELECT t.id, t.title_key, t.year, a.year AS article_year, a.url,
         row_number() OVER (PARTITION BY t.id, t.title_key, t.year, a.year
                            ORDER BY a.url NULLS FIRST, a.abstract NULLS FIRST) AS rn
  FROM triples t JOIN articles_tiered a ON a.tier = 1 AND a.title_key = t.title_key
   AND (a.year = t.year - 1 OR a.year = t.year + 1)
)
SELECT n.id, n.title_key, n.year, n.article_year, n.url FROM near n
WHERE n.rn = 1 AND NOT EXISTS (
  SELECT 1 FROM exact e WHERE e.id = n.id AND e.title_key = n.title_key AND e.year = n.year)
