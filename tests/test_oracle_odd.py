"""The DuckDB comparisons again, on the small copy of the tables with NULLs, repeated rows and keys."""

from __future__ import annotations

import duckdb
import pytest

from flowlens.sources import load_tables
from tests.compare import assert_same_rows
from tests.conftest import TABLES, data_dir
from tests.test_oracle import CASES


@pytest.fixture(scope="module")
def odd_tables(spark):
    return load_tables(spark, data_dir("odd"))


@pytest.fixture(scope="module")
def odd_duck():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir('odd')}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_query_on_odd_rows(name, odd_tables, odd_duck):
    build, sql = CASES[name]
    assert_same_rows(build(odd_tables), odd_duck, sql)
