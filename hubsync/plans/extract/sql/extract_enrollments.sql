-- Who joined which course and when.
SELECT m.userid AS user_id, k.courseid AS course_id,
  make_timestamp(m.timecreated * 1000000) AS enrollment_date
FROM lms_memberships m
LEFT JOIN lms_catalog k ON k.kind = 'enrol' AND k.id = m.enrolid
WHERE m.kind = 'enrolment'
