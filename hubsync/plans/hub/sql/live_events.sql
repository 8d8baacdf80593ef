-- The copy of each event that was updated last, unless it is deleted.
SELECT * FROM (
  SELECT * FROM tracker_events
  QUALIFY row_number() OVER (PARTITION BY event ORDER BY updated_at DESC) = 1
)
WHERE deleted IS NOT TRUE
