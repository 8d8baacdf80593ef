-- The test results after their changes are applied; a null keeps the hub's value.
SELECT v.event AS existing_id,
  CASE WHEN v.event IS NULL THEN 'created' WHEN c.record_id IS NULL THEN 'untouched'
    ELSE 'updated' END AS action,
  coalesce(v.tracked_entity, c.tracked_entity) AS tracked_entity,
  coalesce(c.enrollment, v.enrollment) AS enrollment, coalesce(v.org_unit, c.org_unit) AS org_unit,
  coalesce(c.occurred_at, v.occurred_at) AS occurred_at,
  coalesce(c.course_id, v.course_id) AS course_id,
  coalesce(c.course_stage, v.course_stage) AS course_stage, coalesce(c.module, v.module) AS module,
  coalesce(c.score, v.score) AS score, coalesce(c.category, v.category) AS category,
  v.completion_status
FROM {{read_learning_events}} v
FULL JOIN (
  SELECT DISTINCT ON (record_id) * FROM {{sync_grade_changes}}
  ORDER BY occurred_at DESC NULLS LAST, score DESC NULLS LAST
) c ON c.record_id = v.event
