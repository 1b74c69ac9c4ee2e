"""Every job with checking SQL returns exactly the rows the SQL states.

The jobs run over whole tables: the smallest scale and the table copy with
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from pennant.plans import runs
from pennant.sql import QUERY_SQL
from pennant.testing import compare, duckdb_connection

from conftest import data_root

BATCH_JOBS = sorted(name for name in QUERY_SQL if hasattr(runs, f"run_{name}"))


def _folders():
    root = data_root()
    return [os.path.join(root, name) for name in ("sf0.001", "odd")
            if os.path.isdir(os.path.join(root, name))]


@pytest.fixture(scope="module", params=_folders(), ids=os.path.basename)
def tables(request):
    return request.param, duckdb_connection(request.param)


def test_every_sql_statement_has_a_job():
    streaming = {n for n in QUERY_SQL if n.startswith("stream_")}
    assert set(QUERY_SQL) - streaming == set(BATCH_JOBS)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_sql(spark, tables, name):
    folder, con = tables
    df = getattr(runs, f"run_{name}")(spark, folder)
    report = compare(df, con, QUERY_SQL[name])
    assert report is None, report
