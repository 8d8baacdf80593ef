-- The delivered keys whose value changed between sightings.
SELECT country, data_element, period, org_unit, category_option_combo, len(seen) AS sightings,
  len([i FOR i IN range(1, len(seen)) IF seen[i] IS DISTINCT FROM seen[i + 1]]) AS revisions,
  seen[1] AS first_value, seen[-1] AS last_value
FROM (
  SELECT country, data_element, period, org_unit, category_option_combo,
    list(value ORDER BY fetched_at, response_id, position) AS seen
  FROM {{read_value_responses}}
  WHERE deleted IS NOT TRUE
    AND data_element || period || org_unit || category_option_combo IS NOT NULL
  GROUP BY ALL
)
WHERE revisions > 0
