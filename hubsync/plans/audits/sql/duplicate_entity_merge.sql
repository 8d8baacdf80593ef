-- The records that change when every user is left with one entity.
WITH people AS (
  SELECT tracked_entity,
    max(tracked_entity) FILTER (is_latest) OVER (PARTITION BY user_id) AS person
  FROM {{read_entities}}
  QUALIFY count(*) OVER (PARTITION BY user_id) > 1
), places AS (
  SELECT enrollment, tracked_entity, person, first_value(enrollment) OVER (
    PARTITION BY person, program ORDER BY enrolled_at NULLS LAST, enrollment) AS place
  FROM tracker_enrollments JOIN people USING (tracked_entity)
)
SELECT 'entity' AS kind, tracked_entity AS record_id, 'merged' AS action,
  person AS tracked_entity, NULL::VARCHAR AS enrollment
FROM people WHERE people.tracked_entity <> person
UNION ALL
SELECT 'enrollment', enrollment, IF(enrollment = place, 'relinked', 'merged'), person, place
FROM places WHERE enrollment <> place OR tracked_entity <> person
UNION ALL
SELECT 'event', event, 'relinked',
  coalesce(p.person, v.tracked_entity), coalesce(n.place, v.enrollment)
FROM {{live_events}} v
LEFT JOIN people p ON p.tracked_entity = v.tracked_entity
LEFT JOIN places n ON n.enrollment = v.enrollment
WHERE p.person <> v.tracked_entity OR n.place <> v.enrollment
