-- The rules that each live entity and each enrollment breaks.
WITH people AS (
  SELECT t.tracked_entity, t.org_unit, list_filter([
    IF(u.id IS NULL, 'unknown_org_unit', NULL),
    IF(t.tracked_entity_type = 'TypeLearner' AND e.tracked_entity IS NULL, 'bad_user_id', NULL),
    IF(NOT e.is_latest, 'duplicate_user_id', NULL)
  ], lambda rule: rule IS NOT NULL) AS rules
  FROM tracked_entities t
  LEFT JOIN {{read_entities}} e ON e.tracked_entity = t.tracked_entity
  LEFT JOIN hub_metadata u ON u.kind = 'org_unit' AND u.id = t.org_unit
  WHERE t.deleted IS NOT TRUE
)
SELECT * FROM (
  SELECT 'entity' AS kind, tracked_entity AS record_id, unnest(rules) AS rule, org_unit FROM people
  UNION ALL
  SELECT 'enrollment', n.enrollment, unnest([
    IF(TRY_CAST(regexp_extract(n.enrolled_at,
      '^\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}\.\d{1,6}$') AS TIMESTAMP) IS NULL,
      'bad_date', NULL),
    IF(e.tracked_entity IS NULL, 'unknown_entity', NULL),
    IF(len(e.rules) > 0, 'invalid_entity', NULL),
    IF(p.id IS NULL, 'unknown_program', NULL),
    IF(p.id IS NOT NULL AND a.member_id IS NULL, 'unassigned_org_unit', NULL)
  ]), n.org_unit
  FROM tracker_enrollments n
  LEFT JOIN people e ON e.tracked_entity = n.tracked_entity
  LEFT JOIN hub_metadata p ON p.kind = 'program' AND p.id = n.program
  LEFT JOIN (SELECT DISTINCT * FROM {{listed_ids}} WHERE member_kind = 'org_unit') a
    ON a.owner_id = n.program AND a.member_id = n.org_unit
)
WHERE rule IS NOT NULL
