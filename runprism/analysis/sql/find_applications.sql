SELECT app_id, l.app_name, list(a.attempt_id ORDER BY a.list_position) AS attempt_ids,
    count(*) FILTER (a.start_time_epoch BETWEEN epoch_ms(DATE '2026-03-03') AND epoch_ms(DATE '2026-03-21')
                     AND a.end_time_epoch BETWEEN epoch_ms(DATE '2026-03-04') AND epoch_ms(DATE '2026-03-22'))
        AS matching_attempts
FROM {{latest_attempts}} l JOIN {{current_attempts}} a USING (app_id)
WHERE l.status = 'COMPLETED'
GROUP BY ALL
HAVING matching_attempts > 0
