SELECT code, name FROM category
