, firsts AS (
  SELECT user_id, min(day) AS first_day FROM cleaned_log GROUP BY user_id
), cohorts AS (
  SELECT first_day, count(*) AS cohort_users FROM firsts GROUP BY first_day
), grid AS (
  SELECT first_day, cohort_users,
         CAST(unnest(range(0, CAST(DATE '2017-12-03' - first_day AS BIGINT) + 1)) AS INTEGER) AS days_later
  FROM cohorts
), active AS (
  SELECT f.first_day, CAST(c.day - f.first_day AS INTEGER) AS days_later, count(DISTINCT c.user_id) AS n
  FROM cleaned_log c JOIN firsts f ON c.user_id = f.user_id GROUP BY 1, 2
)
SELECT g.first_day, g.days_later, g.cohort_users, coalesce(a.n, 0) AS active_users,
       coalesce(a.n, 0) / CAST(g.cohort_users AS DOUBLE) AS rate
FROM grid g LEFT JOIN active a ON a.first_day = g.first_day AND a.days_later = g.days_later
