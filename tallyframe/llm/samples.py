"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def bounded_sample(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """About ``most`` rows, or all if there are fewer, chosen by a hash of the id.

    The choice depends on the ids alone, so a run over the same rows repeats it.
    """
    there = rows.count()
    if there <= most:
        return rows
    share = int(most / there * 2**31)
    return rows.filter(F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(2**31)) < share)
