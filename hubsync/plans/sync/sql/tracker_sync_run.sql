-- The records of all five phases. Inner blocks put the hub's tables as the earlier phases left
-- them in place of the given ones. Updated attributes don't matter to later phases.
WITH entity_records AS MATERIALIZED {{sync_entity_changes}},
entities_after AS MATERIALIZED (
  FROM tracked_entities
  UNION ALL BY NAME
  SELECT record_id AS tracked_entity, tracked_entity_type, org_unit, attributes
  FROM entity_records WHERE existing_id IS NULL
)
SELECT phase, IF(existing_id IS NULL, 'create', 'update') AS action, existing_id,
  code AS option_code, user_id, org_unit, course_id, score
FROM (
  SELECT 'options' AS phase, code FROM {{sync_missing_options}}
  UNION ALL BY NAME SELECT 'entities' AS phase, * FROM entity_records
  UNION ALL BY NAME (
    WITH tracked_entities AS (FROM entities_after),
    enrollments_after AS MATERIALIZED {{enrollment_upsert}}
    SELECT 'enrollments' AS phase, * FROM {{sync_enrollment_changes}}
    UNION ALL BY NAME (
      WITH tracker_enrollments AS (FROM enrollments_after)
      SELECT 'grade_events' AS phase, * FROM {{sync_grade_changes}}
      UNION ALL BY NAME SELECT 'course_events' AS phase, * FROM {{sync_course_event_changes}}
    )
  )
)
