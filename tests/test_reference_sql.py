"""Queries against their reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from tallyframe.plans import queries as q
from tallyframe.plans.reference_sql import QUERIES

TABLES = ["extractions", "scan_files", "inflation_feed", "due_items", "settlements", "merit_adjustments"]


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale) if scale != "odd" else os.path.join(data_dir, "odd")
    df = getattr(q, name)(spark, folder)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    rel = _duck(folder).sql(QUERIES[name])
    exp = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=repr)
    assert [c for c in df.columns] == [c for c in rel.columns]
    assert got == exp
