-- Every entry of every metadata object's lists of org units and elements.
SELECT id AS owner_id, kind AS owner_kind, 'org_unit' AS member_kind,
  unnest(organisation_units).id AS member_id
FROM hub_metadata
UNION ALL
SELECT id, kind, 'data_element', unnest(elements).data_element.id FROM hub_metadata
