CASE WHEN regexp_full_match(trim($1), '[0-9]+') THEN try_cast($1 AS BIGINT) END
