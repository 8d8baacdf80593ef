-- Pre-test against post-test for those who took both, per org unit and per course.
WITH counted AS (
  SELECT DISTINCT ON (user_id, course_id, course_stage) * FROM {{sync_prepare_grades}}
  WHERE score IS NOT NULL ORDER BY occurred_at DESC NULLS LAST, score DESC
), learners AS (
  SELECT unnest(['org_unit', 'course']) AS scope, course_id, unnest([a.org_unit, '']) AS org_unit,
    a.score AS pre, b.score AS post
  FROM counted a JOIN counted b USING (user_id, course_id)
  WHERE a.course_stage = 'PRE_TEST' AND b.course_stage = 'POST_TEST'
)
SELECT scope, course_id, org_unit, count(*) AS learners, avg(pre) AS mean_pre,
  avg(post) AS mean_post,
  count(*) FILTER (post > pre) AS improved
FROM learners
GROUP BY ALL
