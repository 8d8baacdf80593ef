-- The course and module options that their sets lack.
WITH needed AS (
  SELECT 'OptCourses1' AS option_set, course_id AS number, course_name AS name
  FROM {{extract_courses}} WHERE category_id IS NOT NULL
  UNION
  SELECT 'OptModules1', category_id, category_name FROM {{extract_courses}} WHERE category_id <> 54
), present AS (
  SELECT id, unnest(options).code AS code FROM hub_metadata WHERE kind = 'option_set'
)
SELECT option_set, number::VARCHAR AS code, name,
  regexp_extract(translate(to_base64(unhex(sha256(
    'option:' || option_set || '|' || number
  ))), '+/', ''), '[A-Xa-z][A-Za-z0-9]{10}') AS record_id
FROM needed
ANTI JOIN present p
  ON p.id = option_set AND TRY_CAST(regexp_extract(p.code, '^-?\d{1,18}$') AS BIGINT) = number
