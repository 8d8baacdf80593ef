-- Records for linked users whose one learning enrollment is missing or out of date.
SELECT user_id, enrollment AS existing_id,
  coalesce(enrollment,
    IF(user_id BETWEEN 0 AND 36 ** 10 - 1 AND tracked_entity = 'Y' || to_base(user_id, 36, 10),
      'Z' || to_base(user_id, 36, 10), NULL),
    regexp_extract(translate(to_base64(unhex(sha256(
    'enrollment:' || tracked_entity || '|PrgLearning'
  ))), '+/', ''), '[A-Xa-z][A-Za-z0-9]{10}')) AS record_id,
  tracked_entity, 'PrgLearning' AS program, 'ACTIVE' AS status, org_unit,
  time_created AS enrolled_at, time_created AS occurred_at
FROM (
  SELECT u.*, n.enrollment,
    n.status = 'ACTIVE' AND n.org_unit = u.org_unit AND n.enrolled_at = u.time_created AS in_step
  FROM {{sync_prepare_users}} u
  LEFT JOIN tracker_enrollments n ON n.program = 'PrgLearning'
    AND n.tracked_entity = u.tracked_entity
  WHERE u.tracked_entity <> '' AND u.org_unit <> ''
  QUALIFY count(*) OVER (PARTITION BY u.user_id) = 1
)
WHERE in_step IS NOT TRUE
