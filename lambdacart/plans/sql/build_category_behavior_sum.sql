SELECT * FROM category_counts ORDER BY buy DESC, category_desc
