-- Given grades with course, item and percentage.
SELECT g.userid AS user_id, k.courseid AS course_id, g.rawgrade AS grade,
  g.rawgrademax AS grade_max,
  CASE WHEN grade_max <> 0 AND isfinite(grade / grade_max * 100)
    THEN round(grade / grade_max * 100, 2) END AS score,
  k.name AS item_name, make_timestamp(g.timemodified * 1000000) AS time_modified
FROM lms_grades g
LEFT JOIN lms_catalog k ON k.kind = 'grade_item' AND k.id = g.itemid
WHERE g.rawgrade IS NOT NULL
