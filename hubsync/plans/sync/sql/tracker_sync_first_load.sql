-- The run's records per phase and org unit when the hub has none yet.
WITH no_entities AS (FROM tracked_entities LIMIT 0),
no_enrollments AS (FROM tracker_enrollments LIMIT 0),
no_events AS (FROM tracker_events LIMIT 0)
SELECT phase, org_unit, count(*) AS records, count(DISTINCT user_id) AS users
FROM (
  WITH tracked_entities AS (FROM no_entities), tracker_enrollments AS (FROM no_enrollments),
  tracker_events AS (FROM no_events)
  FROM {{tracker_sync_run}}
)
WHERE phase <> 'options'
GROUP BY ALL
