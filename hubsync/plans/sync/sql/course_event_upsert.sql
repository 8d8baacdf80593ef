-- The records of course uptake after their changes are applied; a null keeps the hub's value.
SELECT v.event AS existing_id,
  CASE WHEN v.event IS NULL THEN 'created' WHEN c.record_id IS NULL THEN 'untouched'
    ELSE 'updated' END AS action,
  coalesce(c.tracked_entity, v.tracked_entity) AS tracked_entity,
  coalesce(c.org_unit, v.org_unit) AS org_unit,
    coalesce(c.occurred_at, v.occurred_at) AS occurred_at,
  coalesce(c.user_id, v.user_id) AS user_id, coalesce(c.first_name, v.first_name) AS first_name,
  coalesce(c.last_name, v.last_name) AS last_name, coalesce(c.course_id, v.course_id) AS course_id,
  coalesce(c.module, v.module) AS module, coalesce(c.category, v.category) AS category,
  coalesce(c.certificate_issued, v.certificate_issued) AS certificate_issued,
  coalesce(c.completion_status, v.completion_status) AS completion_status
FROM {{read_course_events}} v
FULL JOIN (
  SELECT DISTINCT ON (record_id) record_id, n.*
  FROM {{sync_course_event_changes}} r
  JOIN {{sync_prepare_course_enrollments}} n USING (user_id, course_id, occurred_at)
  ORDER BY n.occurred_at DESC
) c ON c.record_id = v.event
