-- All but the most recent event of each group that shares a match key.
SELECT unnest(events[2:]) AS event, program, org_unit, events[1] AS keep_event,
  len(events) AS group_size
FROM (
  SELECT 'PrgLearning' AS program, org_unit,
    list(event ORDER BY updated_at DESC, event DESC) AS events
  FROM {{read_learning_events}}
  WHERE tracked_entity IS NOT NULL AND course_id IS NOT NULL AND course_stage IS NOT NULL
  GROUP BY tracked_entity, org_unit, course_id, course_stage
  UNION ALL
  SELECT 'PrgCourses1', org_unit, list(event ORDER BY updated_at DESC, event DESC)
  FROM {{read_course_events}}
  WHERE course_id IS NOT NULL AND user_id IS NOT NULL
  GROUP BY org_unit, course_id, user_id
)
