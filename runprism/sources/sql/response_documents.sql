SELECT app_id, attempt_id, resource, age, unnest(documents) AS document, generate_subscripts(documents, 1) AS place
FROM (SELECT *, if(json_type(body) = 'ARRAY', body -> '$[*]', [body]) AS documents FROM {{good_responses}})
