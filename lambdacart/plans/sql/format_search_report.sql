SELECT request_id, route, lookup_key,
       CASE WHEN pv = 0 THEN ' - ' WHEN pv IS NULL THEN '' ELSE CAST(pv AS VARCHAR) END AS pv,
       CASE WHEN fav = 0 THEN ' - ' WHEN fav IS NULL THEN '' ELSE CAST(fav AS VARCHAR) END AS fav,
       CASE WHEN cart = 0 THEN ' - ' WHEN cart IS NULL THEN '' ELSE CAST(cart AS VARCHAR) END AS cart,
       CASE WHEN buy = 0 THEN ' - ' WHEN buy IS NULL THEN '' ELSE CAST(buy AS VARCHAR) END AS buy,
       CASE WHEN R = 0 THEN ' - ' WHEN R IS NULL THEN '' ELSE CAST(R AS VARCHAR) END AS R,
       CASE WHEN R_rank = 0 THEN ' - ' WHEN R_rank IS NULL THEN '' ELSE CAST(R_rank AS VARCHAR) END AS R_rank,
       CASE WHEN R_score = 0 THEN ' - ' WHEN R_score IS NULL THEN '' ELSE CAST(R_score AS VARCHAR) END AS R_score,
       CASE WHEN F = 0 THEN ' - ' WHEN F IS NULL THEN '' ELSE CAST(F AS VARCHAR) END AS F,
       CASE WHEN F_rank = 0 THEN ' - ' WHEN F_rank IS NULL THEN '' ELSE CAST(F_rank AS VARCHAR) END AS F_rank,
       CASE WHEN F_score = 0 THEN ' - ' WHEN F_score IS NULL THEN '' ELSE CAST(F_score AS VARCHAR) END AS F_score,
       CASE WHEN score = 0 THEN ' - ' WHEN score IS NULL THEN '' ELSE CAST(score AS VARCHAR) END AS score
FROM answers
