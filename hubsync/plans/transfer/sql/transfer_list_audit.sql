-- A verdict on each id of each country's element list.
SELECT country, data_element, times_listed, coalesce(delivered, 0) AS value_count,
  CASE WHEN NOT regexp_full_match(data_element, '[A-Za-z][A-Za-z0-9]{10}') THEN 'malformed'
    WHEN data_element NOT IN (SELECT id FROM hub_metadata WHERE kind = 'data_element')
      THEN 'unknown_to_hub'
    WHEN delivered IS NULL THEN 'never_delivered' ELSE 'ok' END AS verdict
FROM (
  SELECT owner_id AS country, member_id AS data_element, count(*)::INT AS times_listed
  FROM {{listed_ids}}
  WHERE owner_kind = 'country' AND member_kind = 'data_element' AND member_id IS NOT NULL
  GROUP BY ALL
)
LEFT JOIN (
  SELECT country, data_element, count(*) AS delivered FROM {{read_value_responses}} GROUP BY ALL
) USING (country, data_element)
