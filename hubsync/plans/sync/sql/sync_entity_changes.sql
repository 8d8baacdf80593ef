-- Records for users who have no entity or differ from it; null differs from any value.
SELECT u.user_id, e.tracked_entity AS existing_id,
  coalesce(e.tracked_entity,
    IF(u.user_id BETWEEN 0 AND 36 ** 10 - 1, 'Y' || to_base(u.user_id, 36, 10), NULL),
    regexp_extract(translate(to_base64(unhex(sha256(
    'entity:' || u.user_id
  ))), '+/', ''), '[A-Xa-z][A-Za-z0-9]{10}')) AS record_id,
  'TypeLearner' AS tracked_entity_type, coalesce(e.org_unit, u.org_unit) AS org_unit,
  [field[1] FOR field IN [
    ['org_unit', u.org_unit, e.org_unit], ['first_name', u.first_name, e.first_name],
    ['last_name', u.last_name, e.last_name], ['gender', u.gender, e.gender],
    ['position', u.position, e.position], ['phase', u.phase, e.phase],
    ['is_sister', u.is_sister, e.is_sister]
  ] IF e.tracked_entity IS NOT NULL AND field[2] IS DISTINCT FROM field[3]] AS changed_columns,
  [entry FOR entry IN [
    {'attribute': 'AtUserId000', 'value': u.user_id::VARCHAR},
    {'attribute': 'AtFirstName', 'value': u.first_name},
    {'attribute': 'AtLastName0', 'value': u.last_name},
    {'attribute': 'AtGender000', 'value': u.gender},
    {'attribute': 'AtPosition0', 'value': u.position},
    {'attribute': 'AtPhase0000', 'value': u.phase},
    {'attribute': 'AtIsSister0', 'value': u.is_sister}
  ] IF entry.value IS NOT NULL] AS attributes
FROM {{sync_prepare_users}} u
LEFT JOIN {{read_entities}} e ON e.tracked_entity = u.tracked_entity
WHERE e.tracked_entity IS NULL OR len(changed_columns) > 0
