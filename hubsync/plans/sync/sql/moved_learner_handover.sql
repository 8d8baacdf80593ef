-- The moved users, with what the sync makes of them once their org unit owns their entity.
WITH moved AS (
  FROM {{user_outcomes}} WHERE reason = 'moved'
), handed AS MATERIALIZED (
  SELECT e.* REPLACE (IF(m.user_id IS NULL, e.program_owners,
    list_append(coalesce(e.program_owners, []), {'org_unit': m.org_unit})) AS program_owners)
  FROM tracked_entities e LEFT JOIN moved m ON m.tracked_entity = e.tracked_entity
), released AS (
  WITH tracked_entities AS (FROM handed)
  SELECT user_id, event IS NULL AND EXISTS (FROM {{read_course_events}} e
    WHERE e.user_id = n.user_id AND e.course_id = n.course_id AND e.org_unit <> n.org_unit)
    AS elsewhere
  FROM {{sync_prepare_course_enrollments}} n
)
SELECT user_id, tracked_entity, owner_org_unit AS from_org_unit,
  program_owners[-1].org_unit AS to_org_unit, len(program_owners)::INT AS owner_count,
  (SELECT count(*) FROM released r WHERE r.user_id = m.user_id) AS released_enrollments,
  (SELECT count(*) FROM released r WHERE r.user_id = m.user_id AND elsewhere) AS filed_elsewhere
FROM moved m JOIN handed USING (tracked_entity)
