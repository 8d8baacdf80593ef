-- A user's completions, cut wherever 1800 seconds or more pass.
SELECT userid AS user_id, make_timestamp(min(timemodified) * 1000000) AS started,
  make_timestamp(max(timemodified) * 1000000) AS ended, count(*) AS completions
FROM (
  SELECT *, count(*) FILTER (pause >= 1800) OVER (PARTITION BY userid ORDER BY timemodified) AS n
  FROM (
    SELECT *, timemodified - lag(timemodified) OVER (PARTITION BY userid ORDER BY timemodified)
      AS pause
    FROM lms_completions
  )
)
GROUP BY userid, n
