-- How often each field differs in the updates of each flow, and how often it alone does.
WITH updates AS (
  SELECT 'users' AS flow, changed_columns FROM {{sync_entity_changes}} WHERE existing_id IS NOT NULL
  UNION ALL
  SELECT 'grades', changed_columns FROM {{sync_grade_changes}} WHERE existing_id IS NOT NULL
  UNION ALL
  SELECT 'course_enrollments', [field[1] FOR field IN [
    ['first_name', n.first_name, v.first_name], ['last_name', n.last_name, v.last_name],
    ['module', n.module::VARCHAR, v.module::VARCHAR], ['category', n.category, v.category],
    ['certificate_issued', n.certificate_issued::VARCHAR, v.certificate_issued::VARCHAR],
    ['completion_status', n.completion_status, v.completion_status]
  ] IF field[2] IS NOT NULL AND field[2] IS DISTINCT FROM field[3]]
  FROM {{sync_prepare_course_enrollments}} n JOIN {{read_course_events}} v USING (event)
)
SELECT flow, field, count(*) AS updates, count(*) FILTER (len(changed_columns) = 1) AS sole_cause
FROM (SELECT *, unnest(changed_columns) AS field FROM updates)
GROUP BY ALL
