-- A run that pauses before the events sends the same as an unbroken one.
SELECT phase, IF(phase LIKE '%events', 2, 1) AS attempt, created, updated
FROM {{tracker_sync_dry_run}}
