-- The non-null element cells of all program tables.
SELECT r.event_id, c.column_name, r.program_id, r.id,
  IF(c.column_type = 'bigint', v.value_int::VARCHAR, v.value) AS value
FROM {{bi_event_rows}} r
JOIN {{read_event_values}} v ON v.event = r.event_id AND v.value IS NOT NULL
JOIN {{bi_program_columns}} c ON c.program_id = r.program_id AND c.data_element = v.data_element
