-- Values and responses of the six-month transfer by country and outcome.
WITH listed AS (FROM {{metadata_assignments}} WHERE owner_kind = 'country')
SELECT country,
  CASE WHEN deleted THEN 'deleted'
    WHEN (period IN ('202409', '202410', '202411', '202412', '202501', '202502')) IS NOT TRUE
      THEN 'other_period'
    WHEN u.member_id IS NULL THEN 'unlisted_org_unit'
    WHEN e.member_id IS NULL THEN 'unlisted_element'
    ELSE 'sent' END AS outcome,
  count(*) AS value_count, count(DISTINCT response_id) AS responses
FROM {{read_value_responses}} v
LEFT JOIN listed u
  ON u.owner_id = v.country AND u.member_kind = 'org_unit' AND u.member_id = v.org_unit
LEFT JOIN listed e
  ON e.owner_id = v.country AND e.member_kind = 'data_element' AND e.member_id = v.data_element
GROUP BY ALL
UNION ALL
SELECT country, reason, 0, count(*) FROM {{response_quarantine}} GROUP BY country, reason
