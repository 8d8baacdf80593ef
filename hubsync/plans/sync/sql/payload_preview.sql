-- The first ten records of three payloads.
SELECT payload,
  row_number() OVER (PARTITION BY payload ORDER BY user_id, course_id, occurred_at)::INT AS place,
  user_id, course_id, existing_id, org_unit
FROM (
  SELECT 'entities' AS payload, * FROM {{sync_entity_changes}}
  UNION ALL BY NAME SELECT 'enrollments' AS payload, * FROM {{sync_enrollment_changes}}
  UNION ALL BY NAME SELECT 'events' AS payload, * FROM {{sync_course_event_changes}}
)
QUALIFY place <= 10
