SELECT key AS category_desc, pv, fav, cart, buy FROM live_totals WHERE scope = 'category'
