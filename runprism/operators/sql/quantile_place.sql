-- The place, from 1, of quantile $1 in the sorted list `sorted`.
least(floor($1 * len(sorted))::BIGINT + 1, len(sorted))
