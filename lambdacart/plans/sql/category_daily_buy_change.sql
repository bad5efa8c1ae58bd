, grid AS (
  SELECT n.category_desc, CAST(d.day AS DATE) AS day
  FROM (SELECT DISTINCT category_desc FROM enriched_log) n,
       generate_series(DATE '2017-11-25', DATE '2017-12-03', INTERVAL 1 DAY) d(day)
), counted AS (
  SELECT g.category_desc, g.day,
         CAST(count_if(e.behavior_type = 'buy') AS BIGINT) AS buy
  FROM grid g LEFT JOIN enriched_log e ON e.category_desc = g.category_desc AND e.day = g.day
  GROUP BY g.category_desc, g.day
)
SELECT category_desc, day, buy,
       lag(buy) OVER (PARTITION BY category_desc ORDER BY day) AS prev_buy,
       buy - lag(buy) OVER (PARTITION BY category_desc ORDER BY day) AS change
FROM counted
