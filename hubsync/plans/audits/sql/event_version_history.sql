-- Each distinct version of an event, and how many elements differ from the version before.
WITH versions AS (
  SELECT *, row_number() OVER by_time::INT AS version, lead(updated_at) OVER by_time AS valid_to
  FROM (SELECT DISTINCT event, updated_at, deleted, data_values FROM tracker_events)
  WINDOW by_time AS (PARTITION BY event ORDER BY updated_at)
), cells AS (
  SELECT event, version, entry.data_element, last(entry.value ORDER BY place) AS value
  FROM (SELECT *, unnest(data_values) AS entry, generate_subscripts(data_values, 1) AS place
    FROM versions)
  WHERE entry.data_element IS NOT NULL
  GROUP BY ALL
), changes AS (
  SELECT event, version, count(*) FILTER (cells.value IS DISTINCT FROM earlier.value) AS n
  FROM cells
  FULL JOIN (SELECT * REPLACE (version + 1 AS version) FROM cells) earlier
    USING (event, version, data_element)
  GROUP BY ALL
)
SELECT event, version, updated_at AS valid_from, valid_to, deleted IS TRUE AS deleted,
  coalesce(n, 0)::INT AS changed_values
FROM versions
LEFT JOIN changes USING (event, version)
