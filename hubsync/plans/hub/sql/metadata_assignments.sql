-- The usable ids that programs, data sets and countries list.
SELECT owner_id, member_kind, member_id, owner_kind, count(*)::INT AS times_listed,
  m.name AS member_name
FROM {{listed_ids}} l
LEFT JOIN hub_metadata m ON m.id = l.member_id AND m.kind = l.member_kind
WHERE owner_kind IN ('program', 'data_set', 'country') AND member_id <> ''
GROUP BY ALL
