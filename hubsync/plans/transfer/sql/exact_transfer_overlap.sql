-- The true figures behind the estimated overlap.
SELECT country, sum(n)::BIGINT AS value_count, count(*) AS distinct_keys, count(held) AS known_keys
FROM (
  SELECT country, data_element, period, org_unit,
    regexp_replace(category_option_combo, '^CocDefault[1-4]$', 'CocDefault0') AS combo,
      count(*) AS n
  FROM {{read_value_responses}}
  WHERE deleted IS NOT TRUE
    AND data_element || period || org_unit || category_option_combo IS NOT NULL
  GROUP BY ALL
)
LEFT JOIN (
  SELECT DISTINCT data_element, period, org_unit, category_option_combo AS combo, true AS held
  FROM facility_values
) USING (data_element, period, org_unit, combo)
GROUP BY country
