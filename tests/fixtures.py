"""A small hand-made shop log, category file and live topic with known answers.

All rows are made up for the tests. Parameters: window 2017-11-25 to 2017-12-03,
recency measured to 2017-12-04.
"""

CATEGORY_CSV = """c1,Books
c2,Books
c3,"Home, Garden"
"""

BEHAVIOR_CSV = """u1,i1,c1,pv,1511568000
u1,i1,c1,pv,1511568000
u1,i1,c1,pv,1511568001
u1,i2,c2,buy,1512345599
u1,i2,c2,buy,1511975142
u1,i3,c9,buy,1511975142
u2,i1,c3,buy,1511975142
u2,i1,c3,cart,1511975142
u2,i1,c3,share,1511975142
u3,i1,c1,fav,1512044958
u4,i1,c1,pv,1511567999
u4,i1,c1,pv,1512345600
u4,i1,c1,pv,oops
,i1,c1,pv,1511975142
u4,i1
"""

LIVE_JSONL = [
    '{"user_id":"u1","item_id":"i1","category_id":"c1","pv_val":true,"fav_val":false,"cart_val":false,"buy_val":true}',
    '{"user_id":"u1","item_id":"i1","category_id":"c1","pv_val":true,"fav_val":false,"cart_val":false,"buy_val":true}',
    '{"user_id":"u3","item_id":"i1","category_id":"c3","cart_val":true}',
    '{"user_id":"u2","item_id":"i1","category_id":"c9","pv_val":true}',
    '{"user_id":"u5","item_id":"i1","category_id":"c1"}',
    "not json",
]


def write(tmp_path, name: str, text: str) -> str:
    path = tmp_path / name
    path.write_text(text)
    return str(path)


def live_messages(spark, values=LIVE_JSONL, partition: int = 0, start: int = 0):
    """Topic rows for the given message values, one offset each."""
    import datetime as dt
    base = dt.datetime(2017, 12, 4, 0, 0, 0)
    rows = [(start + i, partition, base + dt.timedelta(minutes=i), None, v) for i, v in enumerate(values)]
    from lambdacart.schemas import LIVE_MESSAGE
    return spark.createDataFrame(rows, LIVE_MESSAGE)
