-- Each learner's best quiz state per course.
SELECT user_id, course_id, max(completion_state) AS max_state,
  IF(max_state = 0, '0', '1') AS completion_status, count(*) AS completions,
  max(time_modified) AS last_modified
FROM {{extract_completions}}
WHERE course_id IS NOT NULL
GROUP BY user_id, course_id
