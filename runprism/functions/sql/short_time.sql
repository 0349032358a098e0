CASE WHEN $1 IS NULL OR $1 = '' THEN 'N/A'
     WHEN $1 LIKE '%T%' THEN split_part(replace($1, 'T', ' '), '.', 1)
     ELSE $1 END
