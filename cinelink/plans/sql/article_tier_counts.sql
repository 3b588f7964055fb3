WITH articles_keyed AS (
  SELECT title, url, abstract,
         trim(lower(replace(regexp_replace(replace(translate(regexp_replace(replace(title, 'Wikipedia: ', ''), '\(.*film\)', '', 'gs'), '!":;,.-', ''), '  ', ' '), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇')), ' ') AS title_key,
         coalesce(regexp_matches(title, '\(.*film\)', 's'), false) AS film_flag,
         TRY_CAST(NULLIF(regexp_extract(title, '\(([0-9]{4}) film\)', 1), '') AS INTEGER) AS year
  FROM articles
), articles_tiered AS (
  SELECT *, CASE WHEN film_flag AND year IS NOT NULL THEN 1 WHEN film_flag THEN 2 ELSE 3 END AS tier
  FROM articles_keyed
), tiers AS (SELECT * FROM (VALUES (1), (2), (3)) v(tier))
SELECT t.tier, count(a.tier) AS articles, count(DISTINCT a.title_key) AS distinct_keys
FROM tiers t LEFT JOIN articles_tiered a ON a.tier = t.tier GROUP BY t.tier
