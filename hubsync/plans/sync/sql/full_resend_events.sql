-- An event record per accepted grade and course enrollment, matched regardless of org unit.
SELECT 'PrgLearning' AS program, g.user_id, g.tracked_entity, g.org_unit, g.course_id,
  g.course_stage, g.occurred_at, v.event AS existing_id,
  coalesce(v.event,
  regexp_extract(translate(to_base64(unhex(sha256('grade_event:' || array_to_string(
    [coalesce(replace(replace(part, '\', '\\'), '|', '\|'), '\N')
     FOR part IN [g.tracked_entity, g.course_id::VARCHAR, g.item_name, g.occurred_at]],
    '|')))), '+/', ''), '[A-Xa-z][A-Za-z0-9]{10}')) AS record_id,
  list_count([g.course_id::VARCHAR, g.course_stage, g.module::VARCHAR, g.score::VARCHAR,
    g.category])::INT AS value_count
FROM {{sync_prepare_grades}} g
LEFT JOIN (
  SELECT DISTINCT ON (tracked_entity, course_id, course_stage) *
  FROM {{read_learning_events}} ORDER BY updated_at DESC, event DESC
) v USING (tracked_entity, course_id, course_stage)
UNION ALL
SELECT 'PrgCourses1', n.user_id, n.tracked_entity, n.org_unit, n.course_id, NULL, n.occurred_at,
  v.event,
  coalesce(v.event, regexp_extract(translate(to_base64(unhex(sha256(
    'course_event:' || concat_ws('|', n.user_id, n.course_id,
      epoch(n.occurred_at::TIMESTAMP)::BIGINT)
  ))), '+/', ''), '[A-Xa-z][A-Za-z0-9]{10}')),
  IF(n.category IS NULL, 7, 8)
FROM {{sync_prepare_course_enrollments}} n
LEFT JOIN (
  SELECT DISTINCT ON (tracked_entity, course_id) *
  FROM {{read_course_events}} ORDER BY updated_at DESC, event DESC
) v USING (tracked_entity, course_id)
