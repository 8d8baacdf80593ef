-- What each phase of the run sends.
SELECT phase, count(*) FILTER (action = 'create') AS created,
  count(*) FILTER (action = 'update') AS updated, 0::BIGINT AS deleted, 0::BIGINT AS ignored,
  count(DISTINCT user_id) AS users, count(action) = 0 AS skipped
FROM unnest(['options', 'entities', 'enrollments', 'grade_events', 'course_events']) AS p(phase)
LEFT JOIN {{tracker_sync_run}} USING (phase)
GROUP BY phase
