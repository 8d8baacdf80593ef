-- The distinct facility values that are numbers for a month.
SELECT DISTINCT data_element, period, org_unit, category_option_combo, value::DOUBLE AS amount
FROM facility_values
WHERE regexp_full_match(period, '\d{4}(0[1-9]|1[0-2])')
  AND regexp_full_match(value, '-?\d{1,18}(\.\d+)?')
