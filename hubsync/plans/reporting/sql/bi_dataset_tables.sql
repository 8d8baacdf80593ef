-- Each data set's distinct monthly values, numbered and named.
WITH listed AS (SELECT DISTINCT * FROM {{listed_ids}} WHERE owner_kind = 'data_set')
SELECT s.id AS data_set_id,
  row_number() OVER (
    PARTITION BY s.id ORDER BY period, org_unit, data_element, category_option_combo) - 1 AS id,
  s.name AS title, v.*, dx.name AS dx_name, coc.name AS coc_name, ou.name AS org_unit_name
FROM (SELECT DISTINCT * FROM facility_values) v
JOIN listed e ON e.member_kind = 'data_element' AND e.member_id = v.data_element
JOIN listed u ON u.member_kind = 'org_unit' AND u.member_id = v.org_unit AND u.owner_id = e.owner_id
JOIN hub_metadata s ON s.id = e.owner_id
LEFT JOIN hub_metadata dx ON dx.kind = 'data_element' AND dx.id = v.data_element
LEFT JOIN hub_metadata coc ON coc.kind = 'combo' AND coc.id = v.category_option_combo
LEFT JOIN hub_metadata ou ON ou.kind = 'org_unit' AND ou.id = v.org_unit
WHERE regexp_full_match(period, '\d{4}(0[1-9]|1[0-2])') AND period BETWEEN '202001' AND '202503'
