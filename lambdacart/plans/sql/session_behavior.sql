, gaps AS (
  SELECT *, behavior_timestamp - lag(behavior_timestamp) OVER (
           PARTITION BY user_id ORDER BY behavior_timestamp) AS gap
  FROM cleaned_log
), numbered AS (
  SELECT *, count_if(gap IS NULL OR gap > 1800) OVER (
           PARTITION BY user_id ORDER BY behavior_timestamp RANGE UNBOUNDED PRECEDING) AS session
  FROM gaps
), bounds AS (
  SELECT user_id, session, min(behavior_timestamp) AS session_start, max(behavior_timestamp) AS session_end,
         count(*) AS n
  FROM numbered GROUP BY 1, 2
)
SELECT b.user_id, b.session_start, b.session_end, b.session_end - b.session_start AS seconds, b.n AS "rows",
       EXISTS (SELECT 1 FROM cleaned_log c WHERE c.user_id = b.user_id AND c.behavior_type = 'buy'
                 AND c.behavior_timestamp = b.session_end) AS ended_in_buy
FROM bounds b
