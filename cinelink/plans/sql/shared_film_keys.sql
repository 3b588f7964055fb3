SELECT title_key, count(DISTINCT id) AS ids, count(DISTINCT year) AS years FROM (
  SELECT replace(translate(trim(lower(replace(regexp_replace(title, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇')), ' '), '!":;,.-', ''), '  ', ' ') AS title_key, id, CAST(year(release_date) AS INTEGER) AS year FROM films
) WHERE title_key IS NOT NULL GROUP BY title_key HAVING count(DISTINCT id) >= 2
