-- Live records of course uptake with typed columns.
SELECT * REPLACE (
  TRY_CAST(regexp_extract(user_id, '^-?\d{1,18}$') AS BIGINT) AS user_id,
  TRY_CAST(regexp_extract(course_id, '^-?\d{1,18}$') AS BIGINT) AS course_id,
  TRY_CAST(regexp_extract(module, '^-?\d{1,18}$') AS BIGINT) AS module,
  certificate_issued = 'true' AS certificate_issued)
FROM (
  SELECT event, tracked_entity, org_unit, occurred_at, updated_at,
    [v.value FOR v IN data_values IF v.data_element = 'DeUserId000'][-1] AS user_id,
    [v.value FOR v IN data_values IF v.data_element = 'DeFirstName'][-1] AS first_name,
    [v.value FOR v IN data_values IF v.data_element = 'DeLastName0'][-1] AS last_name,
    [v.value FOR v IN data_values IF v.data_element = 'DeCourseId0'][-1] AS course_id,
    [v.value FOR v IN data_values IF v.data_element = 'DeModule000'][-1] AS module,
    [v.value FOR v IN data_values IF v.data_element = 'DeCategory0'][-1] AS category,
    [v.value FOR v IN data_values IF v.data_element = 'DeCertified'][-1] AS certificate_issued,
    [v.value FOR v IN data_values IF v.data_element = 'DeComplete0'][-1] AS completion_status
  FROM {{live_events}}
  WHERE program = 'PrgCourses1'
)
