-- Undeleted monthly values whose org unit and element their country lists, with combos recoded.
WITH listed AS (FROM {{metadata_assignments}} WHERE owner_kind = 'country')
SELECT v.* REPLACE (
    regexp_replace(category_option_combo, '^CocDefault[1-4]$', 'CocDefault0')
    AS category_option_combo),
  v.category_option_combo AS source_combo
FROM {{read_value_responses}} v
JOIN listed u ON u.owner_id = v.country AND u.member_kind = 'org_unit' AND u.member_id = v.org_unit
JOIN listed e
  ON e.owner_id = v.country AND e.member_kind = 'data_element' AND e.member_id = v.data_element
WHERE deleted IS NOT TRUE AND regexp_full_match(period, '\d{4}(0[1-9]|1[0-2])')
