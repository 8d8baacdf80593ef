-- One row per live event and element.
SELECT event, data_element, program, texts[-1] AS value,
  TRY_CAST(regexp_extract(texts[-1], '^\d+$') AS BIGINT) AS value_int,
  texts[1] AS first_value, len(texts)::INT AS entries
FROM (
  SELECT event, entry.data_element, program, list(entry.value ORDER BY place) AS texts
  FROM (
    SELECT event, program, unnest(data_values) AS entry,
      generate_subscripts(data_values, 1) AS place
    FROM {{live_events}}
  )
  WHERE entry.data_element IS NOT NULL
  GROUP BY ALL
)
