-- Every response with its entries as JSON, or the reason why it has none.
SELECT *, CASE WHEN status IS NULL THEN 'no_answer'
    WHEN status IN (401, 403) THEN 'denied'
    WHEN status <> 200 THEN 'http_error'
    WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'invalid_json'
    WHEN list_distinct([json_type(entry) FOR entry IN entries]) <> ['OBJECT'] THEN 'no_values'
  END AS reason
FROM (
  SELECT *, IF(json_valid(body), body, NULL) AS document,
    json_extract(document, '$.dataValues[*]') AS entries
  FROM national_responses
)
