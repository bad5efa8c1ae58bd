"""CSV exports with awkward fields, and refreshed tables that keep their names."""

import pyarrow.parquet as pq

from lambdacart.functions.messages import parse_message
from lambdacart.plans import batch
from lambdacart.plans.context import Context
from lambdacart.sources.catalog import drop_name
from lambdacart.sources.tables import Warehouse, read_behavior_csv, read_category_csv

# Made-up rows: 1512000000 is 2017-11-30.
LOG = 'u1,i1,c1,buy,1512000000\nu1,"i\n2",c1,pv,1512000001\nu2,"i,""3""",c2,pv,1512000002\nu2,i4,c1\n,,,,\n u3 ,i5,c9,pv,1512000003\n'
CATEGORIES = 'c1,"Books,\r\nused"\nc2,"6"" pots"\nc3,\n'


def write_exports(folder, log=LOG):
    (folder / "behavior_log.csv").mkdir(parents=True)
    (folder / "behavior_log.csv" / "part 1.csv").write_text(log, newline="")
    (folder / "behavior_log.csv" / "part-2.csv").write_text("u4,i1,c2,buy,1512000009\n")
    (folder / "category.csv").write_text(CATEGORIES, newline="")


def test_line_breaks_in_quotes_stay_in_one_record(spark, tmp_path):
    write_exports(tmp_path)
    rows = sorted(map(tuple, read_behavior_csv(spark, str(tmp_path / "behavior_log.csv")).collect()), key=str)
    assert rows == sorted([("u1", "i1", "c1", "buy", "1512000000"), ("u1", "i\n2", "c1", "pv", "1512000001"),
                           ("u2", 'i,"3"', "c2", "pv", "1512000002"), ("u2", "i4", "c1", None, None), (None,) * 5,
                           (" u3 ", "i5", "c9", "pv", "1512000003"), ("u4", "i1", "c2", "buy", "1512000009")], key=str)
    (tmp_path / "odd %41 names").mkdir()
    for name, text in (("a%20b.csv", 'u5,"i\n5",c1,pv,1\n'), ("c d.csv", "u6,i6,c1,pv,2\n"), ("empty.csv", "")):
        (tmp_path / "odd %41 names" / name).write_text(text)
    odd = read_behavior_csv(spark, str(tmp_path / "odd %41 names"))
    assert {(r.user_id, r.item_id) for r in odd.collect()} == {("u5", "i\n5"), ("u6", "i6")} and odd.count() == 2
    names = {r.code: r.name for r in read_category_csv(spark, str(tmp_path / "category.csv")).collect()}
    assert names["c2"] == '6" pots' and names["c3"] is None and names["c1"].split() == ["Books,", "used"]


def test_a_later_session_finds_the_refreshed_tables(spark, tmp_path):
    write_exports(tmp_path / "a")
    write_exports(tmp_path / "b", LOG.replace("u1", "u7"))
    want = {"user_behavior": 5, "category": 3, "category_id_desc": 2, "category_behavior": 4, "category_behavior_sum": 2,
            "user_behavior_count": 4, "user_score_merge": 2, "user_behavior_count_score": 2}
    for run, buyer in (("a", "u1"), ("a", "u1"), ("b", "u7")):
        ctx = Context(spark, str(tmp_path / run), input_format="csv")
        report = batch.refresh_named_tables(ctx, str(tmp_path / "warehouse"), "refresh_test")
        assert {r.table_name: r.row_count for r in report.collect()} == want
        later = spark.newSession()
        assert {r.user_id for r in later.table("refresh_test.user_score_merge").collect()} == {buyer, "u4"}
        assert later.table("refresh_test.user_behavior").where("day = '2017-11-30'").count() == 5
    drop_name(spark, "refresh_test", "user_behavior")
    assert not spark.catalog.tableExists("refresh_test.user_behavior")


def test_the_log_is_written_without_dictionaries_for_columns_that_seldom_repeat(spark, tmp_path):
    write_exports(tmp_path)
    batch.batch_refresh(Context(spark, str(tmp_path), input_format="csv"), Warehouse(spark, str(tmp_path / "warehouse")))
    for part in ("user_behavior_groups/reason=kept", "category_behavior"):
        files = list((tmp_path / "warehouse" / part).rglob("*.parquet"))
        assert files
        for file in files:
            group = pq.ParquetFile(file).metadata.row_group(0)
            columns = [group.column(i) for i in range(group.num_columns)]
            plain = {c.path_in_schema for c in columns if not any("DICTIONARY" in e for e in c.encodings)}
            assert plain >= {"item_id", "behavior_timestamp", "behavior_date"} and "user_id" not in plain


def test_number_ids_keep_their_digits_despite_nested_fields(spark):
    values = ['{"client":{"user_id":12.5,"note":"}{"},"user_id":12.50,"item_id":"i","category_id":7}',
              '{"user_id":12.50,"client":{"deep":{"user_id":12.5}},"item_id":1e3,"category_id":"c"}']
    rows = spark.createDataFrame([(v,) for v in values], "value string").select(parse_message("value").alias("p")).collect()
    assert [(r.p.user_id, r.p.item_id, r.p.category_id) for r in rows] == [("12.50", "i", "7"), ("12.50", "1e3", "c")]
