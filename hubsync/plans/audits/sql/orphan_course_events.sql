-- Course events that the learning system doesn't back, with the first reason.
SELECT * FROM (
  SELECT v.event,
    CASE WHEN v.user_id IS NULL OR v.course_id IS NULL THEN 'incomplete_key'
      WHEN u.id IS NULL THEN 'unknown_user'
      WHEN u.deleted <> 0 THEN 'deleted_user'
      WHEN NOT EXISTS (FROM {{extract_enrollments}} n
        WHERE n.user_id = v.user_id AND n.course_id = v.course_id) THEN 'not_enrolled'
      WHEN NOT EXISTS (FROM {{extract_users}} p
        WHERE p.user_id = v.user_id AND p.org_unit = v.org_unit) THEN 'other_org_unit'
    END AS reason,
    v.user_id, v.course_id, v.org_unit
  FROM {{read_course_events}} v
  LEFT JOIN lms_users u ON u.id = v.user_id
)
WHERE reason IS NOT NULL
