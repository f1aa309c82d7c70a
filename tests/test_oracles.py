"""Each report with check SQL must return the same rows as DuckDB running that SQL.

Runs over the regular sample tables and over the copy with nulls, repeated
rows and repeated keys.
"""

import os

import pytest

from strata import jobs
from strata.oracle import run_duckdb, sql_names, sql_text
from strata.tables import SCHEMAS
from tests.compare import assert_same_rows


ORDERED = {"message_volume", "message_volume_stream"}


def _available(folder):
    return [t for t in SCHEMAS if os.path.exists(os.path.join(folder, f"{t}.parquet"))]


@pytest.mark.parametrize("name", sql_names())
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_report_matches_its_check_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    expected = run_duckdb(sql_text(name), folder, _available(folder))
    actual = getattr(jobs, name)(spark, folder)
    if name in ORDERED:
        assert [r[0] for r in actual.select("time").collect()] == sorted(r[0] for r in actual.select("time").collect())
    assert_same_rows(actual, expected)
