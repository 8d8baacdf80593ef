-- The hub's values after the last sent value per key is applied.
SELECT data_element, period, org_unit, category_option_combo, coalesce(s.value, h.value) AS value,
  h.value AS previous_value,
  CASE WHEN s.value IS NULL THEN 'untouched' WHEN h.held IS NULL THEN 'created'
    WHEN s.value = h.value THEN 'unchanged' ELSE 'updated' END AS action
FROM (SELECT DISTINCT *, true AS held FROM facility_values) h
FULL JOIN (
  SELECT DISTINCT ON (data_element, period, org_unit, category_option_combo) *
  FROM {{listed_values}}
  WHERE period BETWEEN '202409' AND '202502'
    AND category_option_combo IS NOT NULL AND value IS NOT NULL
  ORDER BY fetched_at DESC, response_id DESC, position DESC
) s USING (data_element, period, org_unit, category_option_combo)
