-- Each org unit's chain of parents, walked up one step at a time.
WITH RECURSIVE units AS (SELECT id, name, parent FROM hub_metadata WHERE kind = 'org_unit'),
walks AS (
  SELECT id AS org_unit, [id] AS path, name AS path_names, parent FROM units
  UNION ALL
  SELECT w.org_unit, [u.id] || w.path, u.name || ' / ' || w.path_names, u.parent
  FROM walks w JOIN units u ON u.id = w.parent
  WHERE NOT list_contains(w.path, u.id)
)
SELECT org_unit, len(path)::INT AS depth, path[1] AS top_id, path, path_names,
  CASE WHEN parent IS NULL THEN 'top' WHEN list_contains(path, parent) THEN 'cycle'
    ELSE 'broken' END AS ending
FROM walks
QUALIFY row_number() OVER (PARTITION BY org_unit ORDER BY len(path) DESC) = 1
