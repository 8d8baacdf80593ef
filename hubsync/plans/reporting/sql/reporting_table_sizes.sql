-- The catalog of the reporting tables, without their names and locations.
SELECT m.id AS source_id, m.kind, IF(m.kind = 'program', coalesce(m.code, m.id), m.name) AS title,
  count(*) AS row_count, max(t.id) AS last_id
FROM (
  SELECT option_set_id AS source, id FROM {{bi_option_tables}}
  UNION ALL SELECT program_id, id FROM {{bi_event_rows}}
  UNION ALL SELECT data_set_id, id FROM {{bi_dataset_tables}}
) t
JOIN hub_metadata m ON m.id = t.source
GROUP BY ALL
