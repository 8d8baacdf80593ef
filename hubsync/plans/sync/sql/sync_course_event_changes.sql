-- Records for course enrollments without an event, or with a non-null value that it lacks.
SELECT n.user_id, n.course_id, n.event AS existing_id,
  coalesce(n.event, regexp_extract(translate(to_base64(unhex(sha256(
    'course_event:' || concat_ws('|', n.user_id, n.course_id,
      epoch(n.occurred_at::TIMESTAMP)::BIGINT)
  ))), '+/', ''), '[A-Xa-z][A-Za-z0-9]{10}')) AS record_id,
  'PrgCourses1' AS program, 'StgCourses1' AS program_stage,
  n.tracked_entity, n.org_unit, n.occurred_at,
  [entry FOR entry IN [
    {'data_element': 'DeUserId000', 'value': n.user_id::VARCHAR},
    {'data_element': 'DeCourseId0', 'value': n.course_id::VARCHAR},
    {'data_element': 'DeFirstName', 'value': n.first_name},
    {'data_element': 'DeLastName0', 'value': n.last_name},
    {'data_element': 'DeModule000', 'value': n.module::VARCHAR},
    {'data_element': 'DeCategory0', 'value': n.category},
    {'data_element': 'DeCertified', 'value': n.certificate_issued::VARCHAR},
    {'data_element': 'DeComplete0', 'value': n.completion_status}
  ] IF entry.value IS NOT NULL] AS data_values
FROM {{sync_prepare_course_enrollments}} n
LEFT JOIN {{read_course_events}} v ON v.event = n.event
WHERE (n.first_name = v.first_name AND n.last_name = v.last_name AND n.module = v.module
  AND (n.category IS NULL OR n.category = v.category)
  AND n.certificate_issued = v.certificate_issued
  AND n.completion_status = v.completion_status) IS NOT TRUE
