-- Facilities and delivered values per country and closed month of 2024 and 2025.
SELECT c.id AS country, c.period, count(DISTINCT u.member_id) AS facilities,
  count(DISTINCT v.org_unit) AS reporting, count(v.position) AS value_count
FROM (
  SELECT id,
    strftime(unnest(range(DATE '2024-01-01', DATE '2025-03-01', INTERVAL 1 MONTH)),
      '%Y%m') AS period
  FROM hub_metadata WHERE kind = 'country'
) c
LEFT JOIN {{metadata_assignments}} u ON u.owner_id = c.id AND u.member_kind = 'org_unit'
LEFT JOIN {{read_value_responses}} v ON v.country = c.id AND v.period = c.period
  AND v.org_unit = u.member_id AND v.deleted IS NOT TRUE
GROUP BY ALL
