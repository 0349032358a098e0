SELECT * FROM {{cross_join_sizes}} WHERE scanned_rows > 1e10
