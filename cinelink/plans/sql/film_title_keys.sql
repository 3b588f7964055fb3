SELECT id, title, replace(translate(trim(lower(replace(regexp_replace(title, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇')), ' '), '!":;,.-', ''), '  ', ' ') AS title_key FROM films
