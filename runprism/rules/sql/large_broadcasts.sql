SELECT * FROM {{broadcast_sizes}} WHERE data_bytes > 1073741824
