SELECT key AS user_id, pv, fav, cart, buy FROM live_totals WHERE scope = 'user'
