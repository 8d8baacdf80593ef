-- Two requests per missing option, numbered in posting order.
SELECT option_set, code, step,
  row_number() OVER (ORDER BY option_set, code::BIGINT, step) - 1 AS seq, name, record_id,
  IF(step = 1, 'options', 'optionSets/' || option_set || '/options/' || record_id) AS path,
  'CREATE_OR_UPDATE' AS import_strategy,
  IF(step = 1, json_object('id', record_id, 'name', name, 'code', code::BIGINT)::VARCHAR, NULL)
    AS body
FROM (SELECT *, unnest([1, 2]) AS step FROM {{sync_missing_options}})
