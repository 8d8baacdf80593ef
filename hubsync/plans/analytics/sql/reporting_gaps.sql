-- The runs of absent months between two present months of a series.
SELECT data_element, org_unit, category_option_combo,
  printf('%04d%02d', (n + 1) // 12, (n + 1) % 12 + 1) AS first_missing,
  printf('%04d%02d', (next_n - 1) // 12, (next_n - 1) % 12 + 1) AS last_missing,
  next_n - n - 1 AS months
FROM (
  SELECT *, lead(n) OVER (PARTITION BY data_element, org_unit, category_option_combo ORDER BY n)
    AS next_n
  FROM (
    SELECT *, period[1:4]::INT * 12 + period[5:6]::INT - 1 AS n FROM facility_values
    WHERE value <> '' AND regexp_full_match(period, '\d{4}(0[1-9]|1[0-2])')
  )
)
WHERE next_n > n + 1
