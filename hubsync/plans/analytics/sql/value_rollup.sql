-- Totals for each org unit and all units above it.
SELECT unit AS org_unit, data_element, period, sum(amount) AS total, count(*) AS value_count,
  count(DISTINCT facility) AS facilities
FROM (
  SELECT data_element, period, amount, org_unit AS facility,
    unnest(coalesce(path, [org_unit])) AS unit
  FROM {{monthly_amounts}} LEFT JOIN {{org_unit_paths}} USING (org_unit)
)
GROUP BY ALL
