-- Ten sweeps that fit user effects and then course effects to the scores.
WITH RECURSIVE scored AS MATERIALIZED (
  SELECT user_id, course_id, score, avg(score) OVER () AS overall
  FROM {{extract_grades}} WHERE course_id IS NOT NULL AND score IS NOT NULL
), effects AS (
  SELECT DISTINCT 0 AS sweep, course_id, 0::DOUBLE AS effect FROM scored
  UNION ALL
  SELECT sweep + 1, course_id, sum(score - overall - strength) / (count(*) + 5)
  FROM scored
  JOIN (
    SELECT sweep, user_id, sum(score - overall - effect) / (count(*) + 5) AS strength
    FROM scored JOIN effects USING (course_id) WHERE sweep < 10 GROUP BY sweep, user_id
  ) USING (user_id)
  GROUP BY sweep, course_id
)
SELECT course_id, count(*) AS grades, avg(score) AS mean_score,
  min(overall + effect) AS adjusted_score
FROM scored JOIN effects USING (course_id)
WHERE sweep = 10
GROUP BY course_id
