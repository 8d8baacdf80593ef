-- Snapshot rows by flow and outcome.
SELECT flow, outcome, count(*) AS row_count, count(DISTINCT user_id) AS users
FROM (
  SELECT 'users' AS flow, coalesce(reason, IF(tracked_entity IS NULL, 'new', 'matched')) AS outcome,
    user_id
  FROM {{user_outcomes}}
  UNION ALL SELECT 'grades', reason, user_id FROM {{grade_outcomes}}
  UNION ALL SELECT 'grades', IF(event IS NULL, 'new', 'matched'), user_id
    FROM {{sync_prepare_grades}}
  UNION ALL SELECT 'course_enrollments', reason, user_id FROM {{course_enrollment_outcomes}}
  UNION ALL SELECT 'course_enrollments', IF(event IS NULL, 'new', 'matched'), user_id
  FROM {{sync_prepare_course_enrollments}}
)
WHERE outcome IS NOT NULL
GROUP BY ALL
