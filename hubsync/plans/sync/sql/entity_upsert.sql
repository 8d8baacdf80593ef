-- The learners after the entity changes are applied.
WITH changes AS {{sync_entity_changes}}, held AS {{read_entities}}
SELECT c.existing_id, c.user_id, IF(c.existing_id IS NULL, 'created', 'updated') AS action,
  c.org_unit, coalesce(e.owner_org_unit, c.org_unit) AS owner_org_unit,
  u.first_name, u.last_name, u.gender, u.position, u.phase, u.is_sister
FROM changes c
JOIN {{sync_prepare_users}} u ON u.user_id = c.user_id
LEFT JOIN held e ON e.tracked_entity = c.existing_id
WHERE c.user_id BETWEEN 1 AND 999999999999999999
UNION ALL
SELECT tracked_entity, user_id, 'untouched', org_unit, owner_org_unit,
  first_name, last_name, gender, position, phase, is_sister
FROM held ANTI JOIN changes ON existing_id = tracked_entity
