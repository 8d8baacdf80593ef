-- The last six months' values, numbered and batched per country.
SELECT country,
  row_number() OVER (PARTITION BY country ORDER BY fetched_at, response_id, position) - 1 AS seq,
  seq // 5000 AS batch, data_element, period, org_unit, category_option_combo, value
FROM {{listed_values}}
WHERE period BETWEEN '202409' AND '202502'
