-- Pairs of an enrollment and a certificate for its course issued within 90 days.
SELECT m.id AS enrolment_id, c.id AS certificate_id, m.userid AS user_id, k.courseid AS course_id,
  c.timecreated - m.timecreated AS seconds_between
FROM lms_memberships m
JOIN lms_catalog k ON k.kind = 'enrol' AND k.id = m.enrolid
JOIN lms_certificates c ON c.userid = m.userid AND c.courseid = k.courseid
WHERE m.kind = 'enrolment' AND seconds_between BETWEEN 0 AND 7776000
