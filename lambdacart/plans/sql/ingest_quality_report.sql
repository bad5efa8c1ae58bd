, reasons AS (
  SELECT * FROM (VALUES ('kept'), ('incomplete'), ('bad_timestamp'), ('out_of_window'), ('duplicate')) t(reason)
), counted AS (
  SELECT reason, count(*) AS n FROM classified WHERE reason IS NOT NULL GROUP BY reason
  UNION ALL SELECT 'kept', count(*) FROM cleaned
  UNION ALL SELECT 'duplicate', (SELECT count(*) FROM classified WHERE reason IS NULL) - (SELECT count(*) FROM cleaned)
)
SELECT r.reason, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS rows
FROM reasons r LEFT JOIN counted c ON r.reason = c.reason GROUP BY r.reason
