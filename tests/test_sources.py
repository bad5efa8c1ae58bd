"""Readers and the warehouse: CSV to ORC or Parquet tables and views, round trip."""

import pytest

from lambdacart.sources.tables import Warehouse, read_behavior_csv, read_category_csv, register_views
from tests.fixtures import BEHAVIOR_CSV, write

# Made-up category rows with commas, doubled quotes, non-ASCII letters and an empty field.
QUOTED_CSV = 'c1,"Home, Garden"\nc2,"Say ""hi"""\nc3,Épicerie\nc4,\n'


@pytest.mark.parametrize("fmt", ["orc", "parquet"])
def test_csv_to_table_round_trip(spark, tmp_path, fmt):
    raw = read_behavior_csv(spark, write(tmp_path, "log.csv", BEHAVIOR_CSV))
    wh = Warehouse(spark, str(tmp_path / "wh"), fmt=fmt)
    back = wh.write_table(raw, "user_behavior_raw")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, raw.collect()), key=str)
    assert spark.sql("select count(*) from user_behavior_raw").first()[0] == 15
    wh.write_table(raw.limit(3), "user_behavior_raw")
    assert wh.read_table("user_behavior_raw").count() == 3
    wh.drop_table("user_behavior_raw")
    assert not spark.catalog.tableExists("user_behavior_raw")
    assert (tmp_path / "wh" / "user_behavior_raw").exists()


def test_category_csv_dialect(spark, tmp_path):
    rows = {r["code"]: r["name"] for r in read_category_csv(spark, write(tmp_path, "c.csv", QUOTED_CSV)).collect()}
    assert rows == {"c1": "Home, Garden", "c2": 'Say "hi"', "c3": "Épicerie", "c4": None}


def test_register_views(spark):
    register_views(tiny=spark.range(3))
    assert spark.sql("select sum(id) from tiny").first()[0] == 3
