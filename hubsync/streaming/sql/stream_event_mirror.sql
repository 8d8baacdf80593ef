-- The live events once all copies have arrived.
SELECT event, program, org_unit, tracked_entity, status, occurred_at, updated_at,
  coalesce(len(data_values), 0)::INT AS value_count
FROM {{live_events}}
