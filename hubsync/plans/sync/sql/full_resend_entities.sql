-- An entity record per users row inside the learning program, linked by user and org unit.
SELECT u.user_id, u.org_unit, e.tracked_entity AS existing_id,
  coalesce(e.tracked_entity,
  regexp_extract(translate(to_base64(unhex(sha256('entity:' || array_to_string(
    [coalesce(replace(replace(part, '\', '\\'), '|', '\|'), '\N')
     FOR part IN [u.user_id::VARCHAR, u.org_unit]],
    '|')))), '+/', ''), '[A-Xa-z][A-Za-z0-9]{10}')) AS record_id,
  [entry FOR entry IN [
    {'attribute': 'AtUserId000', 'value': u.user_id::VARCHAR},
    {'attribute': 'AtFirstName', 'value': u.first_name},
    {'attribute': 'AtLastName0', 'value': u.last_name},
    {'attribute': 'AtGender000', 'value': u.gender},
    {'attribute': 'AtPosition0', 'value': u.position},
    {'attribute': 'AtPhase0000', 'value': u.phase},
    {'attribute': 'AtIsSister0', 'value': u.is_sister}
  ] IF entry.value IS NOT NULL] AS attributes
FROM {{user_outcomes}} u
LEFT JOIN (
  SELECT DISTINCT ON (user_id, org_unit) * FROM {{learner_attributes}} WHERE user_id > 0
  ORDER BY updated_at DESC, tracked_entity DESC
) e USING (user_id, org_unit)
WHERE u.in_learning
