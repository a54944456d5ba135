"""Rules that the stored tables of a ledger must keep among themselves."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from tallyframe.functions import policy

LINES_OF = {policy.INVOICE_RECEIVED: policy.BUCKET_PAYABLE_INVOICE, policy.INVOICE_SENT: policy.BUCKET_RECEIVABLE_INVOICE}
INVOICES_OF = {policy.RECEIPT_RECEIVED: policy.INVOICE_RECEIVED, policy.RECEIPT_SENT: policy.INVOICE_SENT}


def _rows(check: str, table: str, rows: DataFrame, key: Column, failed: Column) -> DataFrame:
    return rows.select(F.lit(check).alias("check"), F.lit(table).alias("table_name"), key.cast("string").alias("row_id"), failed.alias("failed"))


def _known(check: str, table: str, rows: DataFrame, column: str, key: str, others: DataFrame) -> DataFrame:
    """Rows fail whose ``column`` is none of the values of ``others``."""
    ids = others.toDF("value").distinct().withColumn("there", F.lit(True))
    return _rows(check, table, rows.join(ids, rows[column] == ids["value"], "left"), rows[key], F.col("there").isNull())


def checked_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(check, table_name, row_id, failed)`` for every row that a check looks at."""
    found = []
    for name in policy.DOC_TYPES:
        counts = tables[name].groupBy("id").agg(F.count("*").alias("n"))
        each = counts.select("id", F.explode(F.sequence(F.lit(1), F.col("n"))), "n")
        found.append(_rows("unique_headers", name, each, F.col("id"), F.col("n") > 1))
    for name, lines in LINES_OF.items():
        found.append(_known("invoice_has_lines", name, tables[name], "id", "id", tables[lines].select("parent_id")))
        found.append(_known("line_has_invoice", lines, tables[lines], "parent_id", "parent_id", tables[name].select("id")))
    for name, invoices in INVOICES_OF.items():
        found.append(_known("receipt_has_invoice", name, tables[name], "inv_id", "id", tables[invoices].select("id")))
    trail, parties = tables["merit_audit_trail"], tables["entity_master"]
    found.append(_known("event_has_entity", "merit_audit_trail", trail, "entity_id", "seq", parties.select("id")))
    change = trail.groupBy(F.col("entity_id").alias("id")).agg(F.sum("change").alias("change"))
    sums = parties.join(change, "id", "left")
    wrong = ~F.col("merit").eqNullSafe(F.lit(policy.START_MERIT) + F.coalesce("change", F.lit(0)))
    found.append(_rows("merit_adds_up", "entity_master", sums, F.col("id"), wrong))
    return reduce(DataFrame.unionByName, found)


def check_counts(rows: DataFrame) -> DataFrame:
    """How many rows each check looked at, and how many broke its rule; a check without rows counts none."""
    checks = ["unique_headers", "invoice_has_lines", "line_has_invoice", "receipt_has_invoice", "event_has_entity", "merit_adds_up"]
    names = rows.sparkSession.createDataFrame([(c,) for c in checks], "check string")
    counts = rows.groupBy("check").agg(F.count("*").alias("checked"), F.count_if("failed").alias("failed"))
    return names.join(counts, "check", "left").na.fill(0)
