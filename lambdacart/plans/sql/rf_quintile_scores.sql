, n AS (SELECT count(*) AS n FROM rf), q AS (
  SELECT user_id, R, F,
         (SELECT count(*) FROM rf r2 WHERE r2.R < rf.R) AS ahead_r,
         (SELECT count(*) FROM rf r2 WHERE r2.F > rf.F) AS ahead_f
  FROM rf
)
SELECT user_id, R, CAST(5 - floor(5 * ahead_r / CAST(n AS DOUBLE)) AS INTEGER) AS R_score,
       F, CAST(5 - floor(5 * ahead_f / CAST(n AS DOUBLE)) AS INTEGER) AS F_score,
       CAST(10 - floor(5 * ahead_r / CAST(n AS DOUBLE)) - floor(5 * ahead_f / CAST(n AS DOUBLE)) AS INTEGER) AS score
FROM q, n
