-- The batches of the six-month transfer; only the very first belongs to the first start.
SELECT country, batch, IF(row_number() OVER (ORDER BY country, batch) = 1, 1, 2) AS attempt,
  count(*) AS value_count, count(DISTINCT org_unit) AS org_units,
  min(period) AS first_period, max(period) AS last_period
FROM {{value_transfer_run}}
GROUP BY country, batch
