-- Completions of the modules that are quizzes.
SELECT c.userid AS user_id, m.courseid AS course_id, m.id AS course_module_id, q.name AS quiz_name,
  c.completionstate AS completion_state, make_timestamp(c.timemodified * 1000000) AS time_modified
FROM lms_completions c
JOIN lms_catalog m ON m.kind = 'course_module' AND m.id = c.coursemoduleid AND m.module = 18
LEFT JOIN lms_catalog q ON q.kind = 'quiz' AND q.id = m.instance
