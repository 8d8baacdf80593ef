-- The current copy of each event, and how many copies it has.
SELECT event, program, org_unit, tracked_entity, status, occurred_at, updated_at, deleted,
  coalesce(len(data_values), 0)::INT AS value_count, count(*) OVER (PARTITION BY event) AS copies
FROM tracker_events
QUALIFY row_number() OVER (PARTITION BY event ORDER BY updated_at DESC) = 1
