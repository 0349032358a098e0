CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}GMT')
     THEN epoch_ms(try_strptime($1, '%Y-%m-%dT%H:%M:%S.%gGMT')) END
