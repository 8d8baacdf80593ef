-- The accepted course enrollments, each with the most recent event on the same user and course.
SELECT n.* EXCLUDE (reason), v.event
FROM {{course_enrollment_outcomes}} n
LEFT JOIN (
  SELECT DISTINCT ON (org_unit, course_id, user_id) *
  FROM {{read_course_events}} ORDER BY updated_at DESC, event DESC
) v USING (org_unit, course_id, user_id)
WHERE reason IS NULL
