-- The rules that each live event breaks.
SELECT * FROM (
  SELECT v.event, unnest([
    IF(TRY_CAST(regexp_extract(v.occurred_at,
    '^\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}\.\d{1,6}$') AS TIMESTAMP) IS NULL,
      'bad_date', NULL),
    IF(p.id IS NULL, 'unknown_program', NULL),
    IF(p.id IS NOT NULL AND a.member_id IS NULL, 'unassigned_org_unit', NULL),
    IF(p.program_type = 'WITH_REGISTRATION' AND n.enrollment IS NULL, 'no_enrollment', NULL),
    IF(p.program_type = 'WITH_REGISTRATION' AND n.enrollment IS NOT NULL
      AND (n.program <> v.program OR n.tracked_entity IS DISTINCT FROM v.tracked_entity),
      'wrong_enrollment', NULL)
  ]) AS rule, v.program, v.org_unit
  FROM {{live_events}} v
  LEFT JOIN hub_metadata p ON p.kind = 'program' AND p.id = v.program
  LEFT JOIN (SELECT DISTINCT * FROM {{listed_ids}} WHERE member_kind = 'org_unit') a
    ON a.owner_id = v.program AND a.member_id = v.org_unit
  LEFT JOIN tracker_enrollments n ON n.enrollment = v.enrollment
)
WHERE rule IS NOT NULL
