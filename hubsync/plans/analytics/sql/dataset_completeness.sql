-- Expected, reporting and punctual org units per data set and month.
WITH listed AS (
  SELECT DISTINCT * FROM {{listed_ids}} WHERE owner_kind = 'data_set' AND member_id IS NOT NULL
), reports AS (
  SELECT e.owner_id, v.period, v.org_unit, TRY_CAST(regexp_extract(v.created,
    '^\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}\.\d{1,6}$') AS TIMESTAMP) AS created
  FROM facility_values v
  JOIN listed e ON e.member_kind = 'data_element' AND e.member_id = v.data_element
  JOIN listed u ON u.member_kind = 'org_unit' AND u.member_id = v.org_unit
    AND u.owner_id = e.owner_id
  WHERE v.value <> ''
), due AS (
  SELECT owner_id, count(*) AS expected,
    unnest(range(DATE '2020-01-01', DATE '2025-03-01', INTERVAL 1 MONTH)) AS first_day
  FROM listed WHERE member_kind = 'org_unit' GROUP BY owner_id
)
SELECT d.owner_id AS data_set_id, strftime(first_day, '%Y%m') AS period, expected,
  count(DISTINCT org_unit) AS reported,
  count(DISTINCT org_unit) FILTER (created < first_day + INTERVAL '1 month 15 days') AS on_time,
  reported / expected AS rate
FROM due d
LEFT JOIN reports r ON r.owner_id = d.owner_id AND r.period = strftime(first_day, '%Y%m')
GROUP BY d.owner_id, first_day, expected
