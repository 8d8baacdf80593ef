-- The values of which any field is on their country's element list.
SELECT response_id, position, country, data_element, list(field ORDER BY place) AS matched_fields,
  min(place) > 1 AS by_accident
FROM (
  SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS place,
    unnest(['data_element', 'period', 'org_unit', 'category_option_combo', 'value', 'comment'])
      AS field,
    unnest([data_element, period, org_unit, category_option_combo, value, comment]) AS content
  FROM {{read_value_responses}}
)
SEMI JOIN {{listed_ids}} ON owner_kind = 'country' AND owner_id = country
  AND member_kind = 'data_element' AND member_id = content
GROUP BY ALL
