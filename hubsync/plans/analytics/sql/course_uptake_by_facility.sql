-- Studies begun, completed and certified per org unit and category.
SELECT org_unit, coalesce(category, 'OTHER') AS category, count(DISTINCT user_id) AS learners,
  count(*) AS studies, count(*) FILTER (completion_status = '1') AS completed,
  count(*) FILTER (certificate_issued) AS certified
FROM (
  SELECT DISTINCT user_id, course_id, u.org_unit, category, completion_status, certificate_issued
  FROM {{course_enrollment_outcomes}}
  JOIN {{extract_users}} u USING (user_id)
  WHERE module <> 54 AND u.org_unit IS NOT NULL
)
GROUP BY ALL
