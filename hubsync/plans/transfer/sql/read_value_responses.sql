-- One row per entry of a usable response.
SELECT response_id, (place - 1)::INT AS position, country,
  make_timestamp(epoch_us(fetched_at)) AS fetched_at,
  entry ->> 'dataElement' AS data_element, entry ->> 'period' AS period,
  entry ->> 'orgUnit' AS org_unit, entry ->> 'categoryOptionCombo' AS category_option_combo,
  entry ->> 'value' AS value, entry ->> 'comment' AS comment,
  CASE (entry ->> 'deleted') WHEN 'true' THEN true WHEN 'false' THEN false END AS deleted
FROM (
  SELECT response_id, country, fetched_at, unnest(entries) AS entry,
    generate_subscripts(entries, 1) AS place
  FROM {{response_entries}} WHERE reason IS NULL
)
