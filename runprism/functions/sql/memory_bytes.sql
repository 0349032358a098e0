CASE WHEN regexp_full_match(lower(trim($1)), '[0-9]+(b|[kmgt]b?)?')
     THEN try_cast(regexp_extract($1, '[0-9]+')::DOUBLE
                   * 1024 ** (strpos('bkmgt', regexp_extract(lower($1) || 'm', '[bkmgt]')) - 1) AS BIGINT) END
