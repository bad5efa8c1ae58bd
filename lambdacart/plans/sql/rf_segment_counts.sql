SELECT R_score, F_score, CAST(count(*) AS BIGINT) AS users FROM scores GROUP BY 1, 2
