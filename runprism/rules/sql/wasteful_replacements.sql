SELECT *, coalesce(file_share > 0.3 AND record_share < 0.3, false) AS inefficient,
    coalesce(file_share > 0.6, false) AS bulk
FROM {{replaced_shares}}
WHERE inefficient OR bulk
