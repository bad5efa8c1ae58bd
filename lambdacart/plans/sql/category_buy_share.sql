SELECT category_desc, buy,
       CASE WHEN (SELECT sum(buy) FROM category_counts) <> 0
            THEN buy / CAST((SELECT sum(buy) FROM category_counts) AS DOUBLE) END AS share
FROM category_counts
