-- Rows skipped for an org unit outside a program, and those org units.
SELECT flow, program, count(org_unit) AS skipped_rows, count(DISTINCT org_unit) AS org_unit_count,
  coalesce(string_agg(DISTINCT org_unit, ', ' ORDER BY org_unit), '') AS org_units
FROM (VALUES
  ('users', 'PrgLearning', 'not_in_learning'), ('users', 'PrgCourses1', 'not_in_courses'),
  ('grades', 'PrgLearning', 'unassigned_org_unit')
) AS lines(flow, program, reason)
LEFT JOIN (
  SELECT reason, org_unit FROM {{user_outcomes}}
  UNION ALL SELECT reason, org_unit FROM {{grade_outcomes}}
) USING (reason)
GROUP BY ALL
