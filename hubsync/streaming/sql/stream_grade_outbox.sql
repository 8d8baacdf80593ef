-- The grades that give a change record. Grades with equal values give equal records.
SELECT g.id AS grade_id, c.existing_id, c.tracked_entity, c.enrollment, c.org_unit, c.occurred_at,
  c.course_id, c.course_stage, c.score
FROM (SELECT *, rawgrade / nullif(rawgrademax, 0) * 100 AS share FROM lms_grades) g
LEFT JOIN lms_catalog k ON k.kind = 'grade_item' AND k.id = g.itemid
JOIN (SELECT DISTINCT * FROM {{sync_grade_changes}}) c ON c.user_id = g.userid
  AND c.course_id IS NOT DISTINCT FROM k.courseid AND c.item_name IS NOT DISTINCT FROM k.name
  AND c.score IS NOT DISTINCT FROM IF(isfinite(g.share), round(g.share, 2), NULL)
  AND epoch(c.occurred_at::TIMESTAMP) IS NOT DISTINCT FROM g.timemodified
WHERE g.rawgrade IS NOT NULL
