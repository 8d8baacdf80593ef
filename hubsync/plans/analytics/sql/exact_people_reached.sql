-- The true figures behind the estimated number of people.
SELECT program, span, count(*) AS events, count(DISTINCT tracked_entity) AS people
FROM (
  SELECT *, unnest([occurred_at[1:4] || occurred_at[6:7], occurred_at[1:4], 'all']) AS span
  FROM {{live_events}}
  WHERE tracked_entity IS NOT NULL AND TRY_CAST(regexp_extract(occurred_at,
    '^\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}\.\d{1,6}$') AS TIMESTAMP) IS NOT NULL
)
GROUP BY ALL
