-- Every course enrollment with user, course and progress, and the first reason to leave it out.
SELECT n.user_id, n.course_id, strftime(n.enrollment_date, '%Y-%m-%dT%H:%M:%S.%g') AS occurred_at,
  u.tracked_entity, u.org_unit, u.first_name, u.last_name, c.category_id AS module, c.category,
  EXISTS (FROM {{extract_certificates}} x WHERE x.user_id = n.user_id AND x.course_id = n.course_id)
    AS certificate_issued,
  IF((SELECT max(completion_state) FROM {{extract_completions}} x
    WHERE x.user_id = n.user_id AND x.course_id = n.course_id) <> 0, '1', '0') AS completion_status,
  CASE WHEN u.tracked_entity IS NULL THEN 'no_entity'
    WHEN c.category_id IS NULL THEN 'no_module'
    WHEN c.category_id = 54 THEN 'test_module' END AS reason
FROM {{extract_enrollments}} n
LEFT JOIN {{sync_prepare_users}} u ON u.user_id = n.user_id
LEFT JOIN {{extract_courses}} c ON c.course_id = n.course_id
