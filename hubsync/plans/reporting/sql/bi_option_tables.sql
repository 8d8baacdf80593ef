-- Every entry of every option set, numbered by its place.
SELECT option_set_id, place - 1 AS id, title, entry.id AS uid, entry.code, entry.name
FROM (
  SELECT id AS option_set_id, name AS title, unnest(options) AS entry,
    generate_subscripts(options, 1) AS place
  FROM hub_metadata WHERE kind = 'option_set'
)
