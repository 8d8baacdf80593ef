-- Every row of the users snapshot with its entity, and the first reason to leave it out.
WITH placed AS (
  SELECT u.*,
    EXISTS (FROM {{listed_ids}} WHERE owner_id = 'PrgLearning' AND member_kind = 'org_unit'
      AND member_id = u.org_unit) AS in_learning,
    EXISTS (FROM {{listed_ids}} WHERE owner_id = 'PrgCourses1' AND member_kind = 'org_unit'
      AND member_id = u.org_unit) AS in_courses
  FROM {{extract_users}} u
)
SELECT u.*, e.tracked_entity, e.owner_org_unit,
  CASE WHEN u.org_unit IS NULL THEN 'no_org_unit'
    WHEN NOT in_learning THEN 'not_in_learning'
    WHEN NOT in_courses THEN 'not_in_courses'
    WHEN count_if(in_learning AND in_courses) OVER (PARTITION BY u.user_id) > 1
      THEN 'duplicate_user'
    WHEN e.owner_org_unit <> u.org_unit THEN 'moved' END AS reason
FROM placed u
LEFT JOIN {{read_entities}} e ON e.is_latest AND e.user_id = u.user_id
