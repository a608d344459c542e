"""Each named query against its expected-result SQL run by DuckDB over the same tables."""

import duckdb
import pytest

from choicelab.operators.sql import available, expected_sql
from choicelab.plans import queries, studies
from tests.helpers import as_bag

FOLDERS = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("responses", "country_clusters", "country_indices"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("name", available())
def test_query_matches_expected_sql(spark, tables, name):
    folder, con = tables
    got = getattr(queries if hasattr(queries, name) else studies, name)(spark, folder)
    want = con.execute(expected_sql(name))
    cols = [d[0] for d in want.description]
    want_rows = want.fetchall()
    assert got.columns == cols
    assert as_bag(got.collect()) == as_bag(want_rows)
