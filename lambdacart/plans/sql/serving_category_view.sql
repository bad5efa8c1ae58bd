SELECT * FROM category_view
