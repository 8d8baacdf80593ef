-- The state of every user id that either side knows.
WITH learners AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM {{read_entities}})
SELECT coalesce(u.id, e.user_id) AS user_id,
  CASE WHEN u.id IS NULL THEN 'unknown_user'
    WHEN u.deleted <> 0 THEN IF(e.n > 0, 'deleted_in_source', 'retired')
    WHEN e.n IS NULL THEN 'not_in_hub'
    WHEN e.n > 1 THEN 'several_entities'
    WHEN u.firstname = e.first_name AND u.lastname = e.last_name THEN 'in_step'
    ELSE 'name_differs' END AS state,
  coalesce(e.n, 0) AS entities, e.tracked_entity
FROM lms_users u
FULL JOIN (FROM learners WHERE is_latest) e ON e.user_id = u.id
