WITH articles_keyed AS (
  SELECT title, url, abstract,
         trim(lower(replace(regexp_replace(replace(translate(regexp_replace(replace(title, 'Wikipedia: ', ''), '\(.*film\)', '', 'gs'), '!":;,.-', ''), '  ', ' '), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇')), ' ') AS title_key,
         coalesce(regexp_matches(title, '\(.*film\)', 's'), false) AS film_flag,
         TRY_CAST(NULLIF(regexp_extract(title, '\(([0-9]{4}) film\)', 1), '') AS INTEGER) AS year
  FROM articles
), articles_tiered AS (
  SELECT *, CASE WHEN film_flag AND year IS NOT NULL THEN 1 WHEN film_flag THEN 2 ELSE 3 END AS tier
  FROM articles_keyed
)
SELECT title_key, count(*) AS articles, count(DISTINCT url) AS urls,
       count(*) FILTER (WHERE tier = 1) AS tier1, count(*) FILTER (WHERE tier = 2) AS tier2,
       count(*) FILTER (WHERE tier = 3) AS tier3
FROM articles_tiered WHERE title_key IS NOT NULL GROUP BY title_key HAVING count(*) >= 2
