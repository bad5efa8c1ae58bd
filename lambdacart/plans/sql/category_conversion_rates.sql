SELECT category_desc, pv,
       CASE WHEN pv <> 0 THEN fav / CAST(pv AS DOUBLE) END AS fav_rate,
       CASE WHEN pv <> 0 THEN cart / CAST(pv AS DOUBLE) END AS cart_rate,
       CASE WHEN pv <> 0 THEN buy / CAST(pv AS DOUBLE) END AS buy_rate
FROM category_counts
