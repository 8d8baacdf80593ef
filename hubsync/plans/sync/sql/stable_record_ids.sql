-- The id of every record that the sync may have to create.
SELECT kind, business_key,
  IF(number BETWEEN 0 AND 36 ** 10 - 1,
    IF(kind = 'entity', 'Y', 'Z') || to_base(number, 36, 10),
    regexp_extract(translate(to_base64(unhex(sha256(kind || ':' || business_key))), '+/', ''),
      '[A-Xa-z][A-Za-z0-9]{10}')) AS record_id
FROM (
  SELECT unnest(['entity', 'enrollment']) AS kind, id::VARCHAR AS business_key, id AS number
  FROM lms_users WHERE deleted = 0
  UNION
  SELECT 'course_event', concat_ws('|', user_id, course_id, epoch(enrollment_date)::BIGINT), NULL
  FROM {{extract_enrollments}} WHERE course_id IS NOT NULL
)
