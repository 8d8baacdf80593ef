-- Values more than five median absolute deviations from their series' median.
SELECT *, median(abs(amount - median))
  OVER (PARTITION BY data_element, org_unit, category_option_combo) AS mad
FROM (
  SELECT *, median(amount) OVER series AS median FROM {{monthly_amounts}}
  WINDOW series AS (PARTITION BY data_element, org_unit, category_option_combo)
  QUALIFY count(*) OVER series >= 12
)
QUALIFY mad > 0 AND abs(amount - median) > 5 * mad
