-- The report of a first extract into an empty folder.
SELECT snapshot, n AS parquet_rows, n AS csv_rows, distinct_ids, 0::BIGINT AS previous_rows,
  false AS shrank
FROM (
  SELECT 'users', count(*), count(DISTINCT user_id) FROM {{extract_users}}
  UNION ALL SELECT 'courses', count(*), count(DISTINCT course_id) FROM {{extract_courses}}
  UNION ALL SELECT 'grades', count(*), count(DISTINCT user_id) FROM {{extract_grades}}
  UNION ALL SELECT 'enrollments', count(*), count(DISTINCT user_id) FROM {{extract_enrollments}}
  UNION ALL SELECT 'certificates', count(*), count(DISTINCT user_id) FROM {{extract_certificates}}
  UNION ALL SELECT 'completions', count(*), count(DISTINCT user_id) FROM {{extract_completions}}
) AS sizes(snapshot, n, distinct_ids)
