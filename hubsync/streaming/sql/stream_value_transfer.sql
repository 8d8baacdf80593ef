-- The last listed value of every hub key.
SELECT DISTINCT ON (data_element, period, org_unit, category_option_combo)
  data_element, period, org_unit, category_option_combo, value, country, response_id
FROM {{listed_values}}
WHERE category_option_combo IS NOT NULL AND value IS NOT NULL
ORDER BY fetched_at DESC, response_id DESC, position DESC
