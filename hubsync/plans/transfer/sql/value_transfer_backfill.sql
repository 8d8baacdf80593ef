-- Three countries' values of the whole months since 2023-06-15, numbered and batched.
SELECT country,
  row_number() OVER (PARTITION BY country ORDER BY fetched_at, response_id, position) - 1 AS seq,
  seq // 5000 AS batch, data_element, period, org_unit, category_option_combo, value
FROM {{listed_values}}
WHERE period BETWEEN '202307' AND '202503' AND country IN ('ALDORIA', 'CORMAVI', 'ESKOVA')
