CASE WHEN $1 IS NULL OR $1 < 0 THEN 'N/A'
     WHEN $1 < 1000 THEN $1 || 'ms'
     WHEN $1 < 60000 THEN printf('%.1fs', $1 / 1000)
     WHEN $1 < 3600000 THEN printf('%dm %ds', $1 // 60000, $1 // 1000 % 60)
     ELSE printf('%dh %dm', $1 // 3600000, $1 // 60000 % 60) END
