"""Targeted settlement: payments added to the paid quantity of a named (invoice, item)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEC38 = "decimal(38,4)"


def due_totals(due_items: DataFrame) -> DataFrame:
    """Dues summed per exact (inv_id, item); every row counts, copies included."""
    return due_items.filter(F.col("inv_id").isNotNull() & F.col("item").isNotNull()) \
        .groupBy("inv_id", "item").agg(F.sum("qty_due").cast(DEC38).alias("qty_due"),
                                       F.sum("qty_paid").cast(DEC38).alias("qty_paid"))


def payment_totals(settlements: DataFrame) -> DataFrame:
    return settlements.filter(F.col("qty_received").isNotNull()).groupBy(
        F.col("inv_id"), F.col("item_name").alias("item")).agg(
        F.sum("qty_received").cast(DEC38).alias("_received"))


def targeted_settlement(due_items: DataFrame, settlements: DataFrame) -> DataFrame:
    """Paid quantity after payments and whether each due is settled.

    Both sides are pre-aggregated per key before the join, so a hot invoice or
    item shuffles one partial row per map task instead of all its payments.
    """
    dues = due_totals(due_items)
    paid = payment_totals(settlements)
    j = dues.join(paid, ["inv_id", "item"], "left")
    after = (F.coalesce(F.col("qty_paid"), F.lit(0).cast(DEC38))
             + F.coalesce(F.col("_received"), F.lit(0).cast(DEC38))).cast(DEC38)
    return j.select("inv_id", "item", "qty_due", "qty_paid", after.alias("qty_paid_after")) \
        .withColumn("settled", F.when(F.col("qty_due").isNotNull(),
                                      F.col("qty_paid_after") >= F.col("qty_due")))


def unmatched_payments(due_items: DataFrame, settlements: DataFrame) -> DataFrame:
    """Payments whose (inv_id, item_name) names no due: they change nothing and are reported."""
    keys = due_items.filter(F.col("inv_id").isNotNull() & F.col("item").isNotNull()) \
        .select("inv_id", F.col("item").alias("item_name")).distinct()
    return settlements.join(keys, ["inv_id", "item_name"], "left_anti").select(*settlements.columns)


def invoice_settlement_status(settled: DataFrame) -> DataFrame:
    return settled.groupBy("inv_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("settled") == F.lit(True)).alias("settled_items"),
        F.count_if(F.col("settled").isNull()).alias("unknown_items"),
        F.bool_and(F.coalesce(F.col("settled"), F.lit(False))).alias("fully_settled"),
        F.sum("qty_due").cast(DEC38).alias("qty_due"),
        F.sum("qty_paid_after").cast(DEC38).alias("qty_paid_after"))


# Reference SQL (DuckDB dialect, over tables registered under their names), used by tests.
TARGETED_SETTLEMENT_SQL = """
WITH dues AS (
  SELECT inv_id, item, SUM(qty_due) AS qty_due, SUM(qty_paid) AS qty_paid
  FROM due_items WHERE inv_id IS NOT NULL AND item IS NOT NULL GROUP BY inv_id, item),
paid AS (
  SELECT inv_id, item_name AS item, SUM(qty_received) AS received
  FROM settlements WHERE qty_received IS NOT NULL GROUP BY inv_id, item_name)
SELECT d.inv_id, d.item, CAST(d.qty_due AS DECIMAL(38,4)) AS qty_due,
       CAST(d.qty_paid AS DECIMAL(38,4)) AS qty_paid,
       CAST(COALESCE(d.qty_paid, 0) + COALESCE(p.received, 0) AS DECIMAL(38,4)) AS qty_paid_after,
       CASE WHEN d.qty_due IS NULL THEN NULL
            ELSE COALESCE(d.qty_paid, 0) + COALESCE(p.received, 0) >= d.qty_due END AS settled
FROM dues d LEFT JOIN paid p ON p.inv_id = d.inv_id AND p.item = d.item
"""

INVOICE_SETTLEMENT_STATUS_SQL = """
WITH s AS (""" + TARGETED_SETTLEMENT_SQL + """)
SELECT inv_id, COUNT(*) AS items,
       COUNT(*) FILTER (WHERE settled) AS settled_items,
       COUNT(*) FILTER (WHERE settled IS NULL) AS unknown_items,
       BOOL_AND(COALESCE(settled, FALSE)) AS fully_settled,
       CAST(SUM(qty_due) AS DECIMAL(38,4)) AS qty_due,
       CAST(SUM(qty_paid_after) AS DECIMAL(38,4)) AS qty_paid_after
FROM s GROUP BY inv_id
"""

UNMATCHED_PAYMENTS_SQL = """
SELECT s.* FROM settlements s
WHERE NOT EXISTS (SELECT 1 FROM due_items d
                  WHERE d.item IS NOT NULL AND d.inv_id = s.inv_id AND d.item = s.item_name)
"""
