-- The users that are left out.
SELECT user_id, org_unit, reason, IF(reason = 'moved', owner_org_unit, NULL) AS hub_org_unit
FROM {{user_outcomes}}
WHERE reason IS NOT NULL
