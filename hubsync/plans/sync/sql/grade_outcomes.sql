-- Every given grade with its links, and the first reason to leave it out.
WITH enrolled AS (
  SELECT tracked_entity, count(*) AS n, min(enrollment) AS enrollment, min(org_unit) AS org_unit
  FROM tracker_enrollments WHERE program = 'PrgLearning' GROUP BY ALL
), worded AS (
  SELECT *, regexp_extract_all(item_name, '[\pL\pM\p{Nd}_]+') AS words FROM {{extract_grades}}
)
SELECT g.user_id, g.course_id, g.item_name, g.score,
  strftime(g.time_modified, '%Y-%m-%dT%H:%M:%S.%g') AS occurred_at,
  c.category_id AS module, c.category,
  CASE WHEN list_has_any([nfc_normalize(word) FOR word IN words], ['pre', 'Pre', 'pré', 'Pré'])
      THEN 'PRE_TEST'
    WHEN list_has_any(words, ['post', 'Post']) THEN 'POST_TEST' END AS course_stage,
  e.tracked_entity, n.enrollment, n.org_unit,
  CASE WHEN e.tracked_entity IS NULL THEN 'no_entity'
    WHEN n.n IS NULL THEN 'no_enrollment'
    WHEN n.n > 1 THEN 'many_enrollments'
    WHEN NOT EXISTS (FROM {{listed_ids}} WHERE owner_id = 'PrgLearning' AND member_kind = 'org_unit'
      AND member_id = n.org_unit) THEN 'unassigned_org_unit' END AS reason
FROM worded g
LEFT JOIN {{extract_courses}} c
  ON c.course_id = g.course_id AND c.category_id IS NOT NULL AND c.category IS NOT NULL
LEFT JOIN {{read_entities}} e ON e.is_latest AND e.user_id = g.user_id
LEFT JOIN enrolled n ON n.tracked_entity = e.tracked_entity
