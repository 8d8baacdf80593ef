-- Records for grades with a non-null value that their event lacks.
SELECT g.user_id, g.event AS existing_id,
  coalesce(g.event,
  regexp_extract(translate(to_base64(unhex(sha256('grade_event:' || array_to_string(
    [coalesce(replace(replace(part, '\', '\\'), '|', '\|'), '\N')
     FOR part IN [g.tracked_entity, g.course_id::VARCHAR, g.item_name, g.occurred_at]],
    '|')))), '+/', ''), '[A-Xa-z][A-Za-z0-9]{10}')) AS record_id,
  g.tracked_entity, g.enrollment, g.org_unit, g.occurred_at, g.item_name,
  g.course_id, g.course_stage, g.module, g.score, g.category,
  [name FOR name IN [
    IF(coalesce(g.course_id <> v.course_id, g.course_id IS NOT NULL), 'course_id', NULL),
    IF(coalesce(g.course_stage <> v.course_stage, g.course_stage IS NOT NULL), 'course_stage',
      NULL),
    IF(coalesce(g.module <> v.module, g.module IS NOT NULL), 'module', NULL),
    IF(coalesce(g.score <> v.score, g.score IS NOT NULL), 'score', NULL),
    IF(coalesce(g.category <> v.category, g.category IS NOT NULL), 'category', NULL)
  ] IF name IS NOT NULL] AS changed_columns
FROM {{sync_prepare_grades}} g
LEFT JOIN {{read_learning_events}} v ON v.event = g.event
WHERE len(changed_columns) > 0
