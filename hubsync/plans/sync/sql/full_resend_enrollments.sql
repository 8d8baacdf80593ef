-- An enrollment record per linked users row, reusing the earliest enrollment at its org unit.
SELECT r.user_id, r.existing_id AS tracked_entity, r.org_unit, n.enrollment AS existing_id,
  coalesce(n.enrollment,
  regexp_extract(translate(to_base64(unhex(sha256('enrollment:' || array_to_string(
    [coalesce(replace(replace(part, '\', '\\'), '|', '\|'), '\N')
     FOR part IN [r.existing_id, r.org_unit]],
    '|')))), '+/', ''), '[A-Xa-z][A-Za-z0-9]{10}')) AS record_id,
  'ACTIVE' AS status, u.made AS enrolled_at, u.made AS occurred_at
FROM {{full_resend_entities}} r
JOIN (
  SELECT DISTINCT user_id, strftime(time_created, '%Y-%m-%dT%H:%M:%S.%g') AS made
  FROM {{extract_users}}
) u USING (user_id)
LEFT JOIN (
  SELECT DISTINCT ON (tracked_entity, org_unit) * FROM tracker_enrollments
  WHERE program = 'PrgLearning' ORDER BY enrolled_at NULLS LAST, enrollment
) n ON n.tracked_entity = r.existing_id AND n.org_unit = r.org_unit
WHERE r.existing_id <> '' AND r.org_unit <> ''
