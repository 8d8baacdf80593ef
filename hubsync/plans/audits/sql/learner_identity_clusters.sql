-- Everything reachable through shared user ids or the same name at one org unit.
WITH RECURSIVE people AS (
  SELECT tracked_entity, IF(user_id > 0, user_id, NULL) AS user_id, org_unit,
    nullif(translate(trim(COLUMNS('^(first|last)_name$'), ' '),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS '\1_name'
  FROM {{learner_attributes}}
), links AS (
  SELECT a.tracked_entity AS a, b.tracked_entity AS b FROM people a JOIN people b USING (user_id)
  UNION
  SELECT a.tracked_entity, b.tracked_entity
  FROM people a JOIN people b USING (org_unit, first_name, last_name)
), reach AS (
  SELECT tracked_entity, tracked_entity AS other FROM people
  UNION
  SELECT tracked_entity, b FROM reach JOIN links ON a = other
)
SELECT tracked_entity, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
  count(DISTINCT user_id) OVER (PARTITION BY cluster_id) AS user_ids
FROM people
JOIN (SELECT tracked_entity, min(other) AS cluster_id FROM reach GROUP BY ALL)
  USING (tracked_entity)
