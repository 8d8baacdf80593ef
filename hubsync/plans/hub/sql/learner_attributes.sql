-- Learner entities that aren't deleted, with the last entry of each known attribute.
SELECT * REPLACE (TRY_CAST(regexp_extract(user_id, '^-?\d{1,18}$') AS BIGINT) AS user_id)
FROM (
  SELECT tracked_entity,
    [a.value FOR a IN attributes IF a.attribute = 'AtUserId000'][-1] AS user_id,
    org_unit, coalesce(program_owners[-1].org_unit, org_unit) AS owner_org_unit,
    created_at, updated_at, inactive,
    [a.value FOR a IN attributes IF a.attribute = 'AtFirstName'][-1] AS first_name,
    [a.value FOR a IN attributes IF a.attribute = 'AtLastName0'][-1] AS last_name,
    [a.value FOR a IN attributes IF a.attribute = 'AtGender000'][-1] AS gender,
    [a.value FOR a IN attributes IF a.attribute = 'AtPosition0'][-1] AS position,
    [a.value FOR a IN attributes IF a.attribute = 'AtPhase0000'][-1] AS phase,
    [a.value FOR a IN attributes IF a.attribute = 'AtIsSister0'][-1] AS is_sister
  FROM tracked_entities
  WHERE tracked_entity_type = 'TypeLearner' AND deleted IS NOT TRUE
)
