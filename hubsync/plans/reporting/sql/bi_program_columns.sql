-- Name and type of each program's element columns.
WITH found AS (
  SELECT r.program_id, v.data_element, coalesce(m.name, v.data_element) AS plain,
    count(v.value) AS filled, count(*) FILTER (regexp_full_match(v.value, '\d{1,18}')) AS digits
  FROM {{bi_event_rows}} r
  JOIN {{read_event_values}} v ON v.event = r.event_id
  LEFT JOIN hub_metadata m ON m.kind = 'data_element' AND m.id = v.data_element
  GROUP BY ALL
)
SELECT program_id, data_element,
  IF(count(*) OVER (PARTITION BY program_id, lower(plain)) > 1
    OR lower(plain) IN ('event_id', 'program_id', 'id', 'ou_id', 'ou_name', 'occurred_at',
      'updated_at', 'tracked_entity', 'user_id', 'first_name', 'last_name', 'gender', 'position',
      'phase'),
    plain || ' (' || data_element || ')', plain) AS column_name,
  IF(filled > 0 AND digits = filled, 'bigint', 'string') AS column_type, filled
FROM found
