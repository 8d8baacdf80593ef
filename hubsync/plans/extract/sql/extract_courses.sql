-- Courses with their category, and the label in their name whatever its ASCII case.
SELECT c.id AS course_id, c.name AS course_name, k.id AS category_id, k.name AS category_name,
  CASE WHEN regexp_matches(c.name, '-[Mm][Ee][Dd]-') THEN 'MEDICAL'
    WHEN regexp_matches(c.name, '-[Mm][Gg][Tt]-') THEN 'MANAGEMENT' END AS category
FROM lms_catalog c
LEFT JOIN lms_catalog k ON k.kind = 'category' AND k.id = c.category
WHERE c.kind = 'course'
