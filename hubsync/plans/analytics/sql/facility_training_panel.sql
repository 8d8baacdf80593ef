-- Monthly totals beside the facility's staff, enrolled and certified before the next month.
WITH totals AS (
  SELECT org_unit, data_element, period, sum(amount) AS total
  FROM {{monthly_amounts}} GROUP BY ALL
), people AS (
  SELECT DISTINCT user_id, org_unit, time_created, joined, issued
  FROM {{extract_users}}
  LEFT JOIN (SELECT user_id, min(enrollment_date) AS joined
    FROM {{extract_enrollments}} GROUP BY ALL) USING (user_id)
  LEFT JOIN (SELECT user_id, min(issue_date) AS issued
    FROM {{extract_certificates}} GROUP BY ALL) USING (user_id)
), counts AS (
  SELECT m.org_unit, period, count(user_id) AS staff,
    count(user_id) FILTER (epoch(joined) < ends) AS enrolled,
    count(user_id) FILTER (epoch(issued) < ends) AS certified
  FROM (
    SELECT DISTINCT org_unit, period,
      epoch(make_date(period[:4]::INT, period[5:]::INT, 1) + INTERVAL 1 MONTH) AS ends
    FROM totals
  ) m
  LEFT JOIN people p ON p.org_unit = m.org_unit AND epoch(time_created) < ends
  GROUP BY ALL
)
SELECT totals.*, staff, enrolled, certified FROM totals JOIN counts USING (org_unit, period)
