SELECT category_id, category_desc FROM category_map
