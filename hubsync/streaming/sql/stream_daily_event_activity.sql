-- Distinct event versions by program, day and kind.
SELECT program, updated::DATE AS day,
  count(*) FILTER (deleted IS NOT TRUE AND updated_at[:23] = created_at[:23]) AS creations,
  count(*) FILTER (deleted IS NOT TRUE AND updated_at[:23] <> created_at[:23]) AS edits,
  count(*) FILTER (deleted) AS deletions
FROM (
  SELECT DISTINCT event, updated_at, created_at, program, deleted,
    TRY_CAST(regexp_extract(updated_at,
    '^\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}\.\d{1,6}$') AS TIMESTAMP) AS updated
  FROM tracker_events
)
WHERE updated IS NOT NULL
GROUP BY ALL
