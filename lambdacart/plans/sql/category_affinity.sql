, bought AS (
  SELECT DISTINCT user_id, category_desc AS name FROM enriched_log WHERE behavior_type = 'buy'
), each AS (
  SELECT name, count(*) AS buyers FROM bought GROUP BY name
), pairs AS (
  SELECT a.name AS category_a, b.name AS category_b, count(*) AS buyers_both
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.name < b.name GROUP BY ALL
)
SELECT category_a, category_b, a.buyers AS buyers_a, b.buyers AS buyers_b, buyers_both,
       buyers_both::DOUBLE * (SELECT count(DISTINCT user_id) FROM bought) / (a.buyers::DOUBLE * b.buyers) AS lift
FROM pairs JOIN each a ON a.name = category_a JOIN each b ON b.name = category_b
