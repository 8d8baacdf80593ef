-- Learners with a positive user id; the most recently updated one counts per user.
SELECT * REPLACE (
  TRY_CAST(regexp_extract(l.created_at,
    '^\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}\.\d{1,6}$') AS TIMESTAMP) AS created_at,
  TRY_CAST(regexp_extract(l.updated_at,
    '^\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}\.\d{1,6}$') AS TIMESTAMP) AS updated_at),
  row_number() OVER (PARTITION BY user_id ORDER BY l.updated_at DESC, tracked_entity DESC) = 1
    AS is_latest
FROM {{learner_attributes}} l
WHERE user_id > 0
