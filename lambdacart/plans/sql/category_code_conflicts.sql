SELECT code, list_sort(list(DISTINCT name)) AS names, max(name) AS chosen
FROM category WHERE length(code) > 0 AND length(name) > 0
GROUP BY code HAVING count(DISTINCT name) >= 2
