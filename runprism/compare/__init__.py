"""Compare baseline and candidate runs, for any number of pairs at once.

`requests` is any table with `baseline_app_id` and `candidate_app_id` columns and an optional `request_id`.
"""
