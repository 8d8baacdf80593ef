-- The enrollments after their changes are applied.
WITH changes AS {{sync_enrollment_changes}}
SELECT record_id AS enrollment, existing_id,
  IF(existing_id IS NULL, 'created', 'updated') AS action,
  tracked_entity, program, status, org_unit, enrolled_at
FROM changes
UNION ALL
SELECT enrollment, enrollment, 'untouched', tracked_entity, program, status, org_unit, enrolled_at
FROM tracker_enrollments ANTI JOIN changes ON existing_id = enrollment
