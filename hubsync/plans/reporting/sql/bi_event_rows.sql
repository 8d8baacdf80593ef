-- Reportable events, numbered per program, with their learner's attributes.
WITH dated AS (
  SELECT *, TRY_CAST(regexp_extract(occurred_at,
    '^\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}\.\d{1,6}$') AS TIMESTAMP) AS occurred,
    TRY_CAST(regexp_extract(updated_at,
    '^\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}\.\d{1,6}$') AS TIMESTAMP) AS updated
  FROM {{live_events}}
)
SELECT v.event AS event_id, v.program AS program_id,
  row_number() OVER (PARTITION BY v.program ORDER BY v.created_at, v.event) - 1 AS id,
  v.org_unit AS ou_id, v.org_unit_name AS ou_name, v.occurred AS occurred_at,
    v.updated AS updated_at,
  IF(p.program_type = 'WITH_REGISTRATION', v.tracked_entity, NULL) AS tracked_entity,
  e.user_id, e.first_name, e.last_name, e.gender, e.position, e.phase
FROM dated v
JOIN hub_metadata p ON p.kind = 'program' AND p.id = v.program
LEFT JOIN {{learner_attributes}} e ON e.org_unit = v.org_unit
  AND e.tracked_entity = IF(p.program_type = 'WITH_REGISTRATION', v.tracked_entity, NULL)
WHERE v.occurred::DATE BETWEEN '2021-01-11' AND '2025-03-31'
