-- The effect of importing the entity changes under each strategy.
WITH counts AS (
  SELECT count(*) - count(existing_id) AS fresh, count(existing_id) AS known,
    count(*) FILTER ('org_unit' IN changed_columns) AS transferred
  FROM {{sync_entity_changes}}
), applied AS (
  SELECT *, unnest(['CREATE', 'UPDATE', 'CREATE_AND_UPDATE']) AS strategy FROM counts
)
SELECT strategy, IF(strategy = 'UPDATE', 0, fresh) AS created,
  IF(strategy = 'CREATE', 0, known) AS updated, 0::BIGINT AS deleted,
  fresh + known - created - updated AS ignored,
  (SELECT count(*) FROM tracked_entities) + created AS rows_after,
  ignored + IF(strategy = 'CREATE', 0, transferred) AS still_pending
FROM applied
