-- The accepted grades, each with the most recent event on the same test.
SELECT g.* EXCLUDE (reason), v.event
FROM {{grade_outcomes}} g
LEFT JOIN (
  SELECT DISTINCT ON (tracked_entity, org_unit, course_id, course_stage) *
  FROM {{read_learning_events}} ORDER BY updated_at DESC, event DESC
) v USING (tracked_entity, org_unit, course_id, course_stage)
WHERE reason IS NULL
