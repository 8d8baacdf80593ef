-- The recoded keys that hold several values of one response.
SELECT response_id, data_element, period, org_unit, category_option_combo, count(*) AS value_count,
  count(DISTINCT source_combo) AS source_combos, last(value ORDER BY position) AS last_value,
  sum(TRY_CAST(regexp_extract(value, '^-?\d{1,18}(\.\d+)?$') AS DOUBLE)) AS value_sum
FROM {{listed_values}}
WHERE period BETWEEN '202409' AND '202502' AND category_option_combo IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
