"""Every query with reference SQL returns the same rows as DuckDB running that SQL,
on the regular tables and on the small tables with nulls and repeated keys."""

import pytest

from lambdacart.plans import queries, reference_sql
from tests.compare import data_dir, diff, duckdb_connection, duckdb_rows, spark_rows

NAMES = reference_sql.names()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, folder, name):
    df = getattr(queries, name)(spark, folder)
    con = duckdb_connection(folder)
    cols, expected = duckdb_rows(con, reference_sql.statement(name))
    assert df.columns == cols
    got = spark_rows(df)
    assert got == expected, diff(got, expected)
