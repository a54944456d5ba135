"""What clients owe us, month by month, from a log of balance changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tallyframe.functions import policy

MONEY = "decimal(38,8)"


def balance_changes(invoice_lines: DataFrame, matches: DataFrame) -> DataFrame:
    """``(entity_id, at, invoiced, settled)``: one row when a receivable line is opened and one per receipt line it gets.

    A line's balance is its unfilled quantity times its price, and zero once it is completed.  Lines without
    quantity or price have none.  A receipt lowers the balance by ``settled``, which is negative if it raises it.
    """
    receivable = F.col("side") == policy.SIDE_RECEIVABLE
    lines = invoice_lines.filter(receivable & F.col("qty").isNotNull() & F.col("price").isNotNull()).select(
        "seq", "line_no", "entity_id", F.col("processed_at").alias("at"), "qty", "price")
    zero = F.lit(0).cast(MONEY)
    opened = lines.select("entity_id", "at", (F.col("qty") * F.col("price")).cast(MONEY).alias("invoiced"), zero.alias("settled"))
    received = matches.filter(receivable & F.col("invoice_seq").isNotNull()).select(
        F.col("invoice_seq").alias("seq"), F.col("invoice_line_no").alias("line_no"), F.col("processed_at").alias("received_at"),
        "qty_received", "fulfilled_after", "status_after")
    # A completed line gives up what was still open before this receipt; any other, the quantity received.
    quantity = F.when(F.col("status_after") == policy.COMPLETED, F.col("qty") - F.col("fulfilled_after") + F.col("qty_received")) \
        .otherwise(F.col("qty_received")).cast("decimal(19,4)")
    settled = lines.join(received, ["seq", "line_no"]).select(
        "entity_id", F.col("received_at").alias("at"), zero.alias("invoiced"), (quantity * F.col("price")).cast(MONEY).alias("settled"))
    return opened.unionByName(settled)


def receivables_rollforward(changes: DataFrame) -> DataFrame:
    """Per client and month with a change: owed at the start, invoiced, settled, and owed at the end."""
    months = changes.groupBy("entity_id", F.trunc("at", "month").alias("month")).agg(
        F.sum("invoiced").cast(MONEY).alias("invoiced"), F.sum("settled").cast(MONEY).alias("settled"))
    change = (F.col("invoiced") - F.col("settled")).cast(MONEY)
    closing = F.sum(change).over(Window.partitionBy("entity_id").orderBy("month")).cast(MONEY)
    return months.withColumn("closing", closing).select(
        "entity_id", "month", (F.col("closing") - change).cast(MONEY).alias("opening"), "invoiced", "settled", "closing")
