SELECT scope, key, pv, fav, cart, buy FROM live_totals
