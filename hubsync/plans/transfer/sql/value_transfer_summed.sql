-- The six-month transfer with one value per response and key: the last of each national combo,
-- summed if there are several. This definition is exact up to 18 fraction digits.
WITH corrected AS (
  FROM {{listed_values}}
  QUALIFY source_combo IS NULL OR position = max(position) OVER (
    PARTITION BY response_id, data_element, period, org_unit, source_combo)
), settled AS (
  SELECT country, fetched_at, response_id, max(position) AS position,
    data_element, period, org_unit, category_option_combo, last(value ORDER BY position) AS latest,
    IF(count(*) > 1,
      sum(TRY_CAST(regexp_extract(value, '^-?\d{1,18}(\.\d+)?$') AS DECIMAL(38, 18))),
        NULL) AS total
  FROM corrected
  WHERE period BETWEEN '202409' AND '202502'
  GROUP BY country, fetched_at, response_id, data_element, period, org_unit, category_option_combo,
    IF(category_option_combo IS NULL, position, NULL)
)
SELECT country,
  row_number() OVER (PARTITION BY country ORDER BY fetched_at, response_id, position) - 1 AS seq,
  seq // 5000 AS batch, data_element, period, org_unit, category_option_combo,
  coalesce(regexp_replace(total::VARCHAR, '\.?0*$', ''), latest) AS value
FROM settled
