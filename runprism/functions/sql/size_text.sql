CASE WHEN $1 IS NULL OR $1 < 0 THEN 'N/A'
     WHEN $1 < 1024 THEN $1 || ' B'
     WHEN $1 < 1024 ** 2 THEN printf('%.1f KB', round_even($1 * 10 / 1024, 0) / 10)
     WHEN $1 < 1024 ** 3 THEN printf('%.1f MB', round_even($1 * 10 / 1024 ** 2, 0) / 10)
     ELSE printf('%.2f GB', round_even($1 / 1024 ** 3 * 100, 0) / 100) END
