-- The listed value keys on which the hub and the national servers disagree.
WITH listed AS (
  SELECT owner_id AS country, u.member_id AS org_unit, e.member_id AS data_element
  FROM {{metadata_assignments}} u JOIN {{metadata_assignments}} e USING (owner_id, owner_kind)
  WHERE owner_kind = 'country' AND u.member_kind = 'org_unit' AND e.member_kind = 'data_element'
), standing AS (
  FROM {{read_value_responses}} SEMI JOIN listed USING (country, org_unit, data_element)
  WHERE period || category_option_combo IS NOT NULL AND (value IS NOT NULL OR deleted)
  QUALIFY row_number() OVER (
    PARTITION BY country, data_element, period, org_unit, category_option_combo
    ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
), national AS (
  SELECT data_element, period, org_unit,
    regexp_replace(s.category_option_combo, '^CocDefault[1-4]$', 'CocDefault0')
      AS category_option_combo,
    last(value ORDER BY fetched_at, response_id, position) FILTER (deleted IS NOT TRUE)
      AS national_value
  FROM standing s GROUP BY ALL
), hub AS (
  SELECT DISTINCT data_element, period, org_unit, category_option_combo, value AS hub_value
  FROM facility_values SEMI JOIN listed USING (org_unit, data_element)
)
SELECT data_element, period, org_unit, category_option_combo,
  CASE WHEN h.period IS NULL THEN IF(national_value IS NULL, NULL, 'missing')
    WHEN n.period IS NULL THEN 'hub_only'
    WHEN national_value IS NULL THEN 'withdrawn'
    WHEN national_value IS DISTINCT FROM hub_value THEN 'differs' END AS state,
  national_value, hub_value
FROM national n FULL JOIN hub h USING (data_element, period, org_unit, category_option_combo)
WHERE state IS NOT NULL
