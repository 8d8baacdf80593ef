-- Accounts in use, once per cohort membership, with the decoded profile.
SELECT u.id AS user_id, u.firstname AS first_name, u.lastname AS last_name,
  make_timestamp(u.timecreated * 1000000) AS time_created,
  make_timestamp(u.lastaccess * 1000000) AS last_access,
  k.idnumber AS org_unit,
  MAP {'1': 'Male', '2': 'Female'}[u.gender] AS gender,
  left(nullif(u.cadre, 'unassigned'), 100) AS position,
  left(nullif(u.program_stage, 'unassigned'), 100) AS phase,
  IF(u.is_sister = 1, 'YES', 'NO') AS is_sister
FROM lms_users u
LEFT JOIN lms_memberships m ON m.kind = 'cohort' AND m.userid = u.id
LEFT JOIN lms_catalog k ON k.kind = 'cohort' AND k.id = m.cohortid
WHERE u.deleted = 0
