-- The responses that give no values.
SELECT response_id, country, status, reason, length(body) AS body_length
FROM {{response_entries}}
WHERE reason IS NOT NULL
