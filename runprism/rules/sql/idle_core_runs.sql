SELECT c.*, if(dynamic_allocation, 'dynamic', 'static') AS allocation
FROM {{core_use}} c LEFT JOIN {{allocation_modes}} USING (app_id, attempt_id)
WHERE idle_rate > 0.5
