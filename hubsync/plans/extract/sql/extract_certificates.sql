-- Issued certificates with their template's name.
SELECT c.userid AS user_id, k.name AS certificate_name,
  make_timestamp(c.timecreated * 1000000) AS issue_date, c.courseid AS course_id
FROM lms_certificates c
LEFT JOIN lms_catalog k ON k.kind = 'template' AND k.id = c.templateid
