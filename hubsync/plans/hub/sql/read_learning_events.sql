-- Live test results with typed columns.
SELECT * REPLACE (
  TRY_CAST(regexp_extract(course_id, '^-?\d{1,18}$') AS BIGINT) AS course_id,
  TRY_CAST(regexp_extract(module, '^-?\d{1,18}$') AS BIGINT) AS module,
  TRY_CAST(regexp_extract(score, '^-?\d{1,18}(\.\d+)?$') AS DOUBLE) AS score)
FROM (
  SELECT event, tracked_entity, enrollment, org_unit, occurred_at, updated_at,
    [v.value FOR v IN data_values IF v.data_element = 'DeCourseId0'][-1] AS course_id,
    [v.value FOR v IN data_values IF v.data_element = 'DeStage0000'][-1] AS course_stage,
    [v.value FOR v IN data_values IF v.data_element = 'DeModule000'][-1] AS module,
    [v.value FOR v IN data_values IF v.data_element = 'DeScore0000'][-1] AS score,
    [v.value FOR v IN data_values IF v.data_element = 'DeCategory0'][-1] AS category,
    [v.value FOR v IN data_values IF v.data_element = 'DeComplete0'][-1] AS completion_status
  FROM {{live_events}}
  WHERE program = 'PrgLearning'
)
