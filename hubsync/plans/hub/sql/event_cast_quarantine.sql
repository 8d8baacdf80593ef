-- Fields of the synced programs' events whose text doesn't fit their type.
WITH fields AS (
  SELECT event, unnest(['occurred_at', 'updated_at']) AS field, program, 'timestamp' AS expected,
    unnest([occurred_at, updated_at]) AS raw_value
  FROM {{live_events}}
  UNION ALL
  SELECT event, data_element, program, IF(data_element = 'DeScore0000', 'number', 'integer'), value
  FROM {{read_event_values}}
  WHERE data_element IN ('DeUserId000', 'DeCourseId0', 'DeModule000', 'DeScore0000')
)
SELECT * FROM fields
WHERE program IN ('PrgLearning', 'PrgCourses1') AND raw_value IS NOT NULL AND CASE expected
  WHEN 'integer' THEN NOT regexp_full_match(raw_value, '-?\d{1,18}')
  WHEN 'number' THEN NOT regexp_full_match(raw_value, '-?\d{1,18}(\.\d+)?')
  ELSE TRY_CAST(regexp_extract(raw_value,
    '^\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}\.\d{1,6}$') AS TIMESTAMP) IS NULL END
