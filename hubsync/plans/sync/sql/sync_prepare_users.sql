-- The users that the hub can take, with option codes for labels.
SELECT user_id, tracked_entity, org_unit, first_name, last_name,
  coalesce(upper(gender), 'UNKNOWN') AS gender,
  CASE WHEN position IN ('Nurse', 'Midwife', 'Doctor', 'Lab Technician', 'Clinical Officer',
      'Cashier', 'Accountant', 'Records', 'Stores', 'Pharmacist', 'Counsellor', 'Administrator',
      'In-Charge', 'HUMC')
    THEN translate(upper(position), ' -', '__') END AS position,
  CASE phase WHEN 'Intensive' THEN 'ACTIVE' WHEN 'Certified' THEN 'ALUMNI' END AS phase,
  is_sister,
  strftime(time_created, '%Y-%m-%dT%H:%M:%S.%g') AS time_created,
  strftime(last_access, '%Y-%m-%dT%H:%M:%S.%g') AS last_access
FROM {{user_outcomes}}
WHERE reason IS NULL
