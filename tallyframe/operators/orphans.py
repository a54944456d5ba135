"""Why receipt lines found no invoice line, and which open line they probably belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tallyframe.functions import names, policy

NO_NAME, NO_QUANTITY, ALL_FILLED, TOO_EARLY, MISSPELT, NEVER_INVOICED = (
    "no_name", "no_quantity", "all_filled", "too_early", "misspelt", "never_invoiced")


def orphan_causes(orphans: DataFrame, progress: DataFrame) -> DataFrame:
    """The first cause that applies to each orphan receipt line, and a suggested invoice line.

    ``progress`` holds the invoice lines of both sides after all receipts were matched.  The suggestion is the
    oldest line of the same side that is still open and whose name agrees but for case, spacing and
    Unicode form.  Nothing is matched to it, so several orphans may get the same one.

    Invoice lines are reduced to one row per name before the join, however often an item occurs.
    """
    lines = progress.filter(F.col("item_name").isNotNull() & F.col("qty").isNotNull())
    is_open = F.col("status") != policy.COMPLETED
    by_name = lines.groupBy("side", "item_name").agg(
        F.min("seq").alias("first_seq"), F.min(F.when(is_open, F.struct("seq", "line_no", "parent_id"))).alias("oldest"))
    known = orphans.select("item_name").union(by_name.select("item_name")).filter("item_name IS NOT NULL").distinct()
    folded = known.withColumn("folded", names.folded_name(F.col("item_name")))
    by_fold = by_name.join(folded, "item_name").groupBy("side", "folded").agg(F.min("oldest").alias("oldest"), F.lit(True).alias("alike"))
    rows = orphans.join(by_name.select("side", "item_name", "first_seq"), ["side", "item_name"], "left") \
        .join(folded, "item_name", "left").join(by_fold, ["side", "folded"], "left")
    cause = (F.when(F.col("item_name").isNull(), F.lit(NO_NAME))
             .when(F.col("qty_received").isNull(), F.lit(NO_QUANTITY))
             .when(F.col("first_seq") < F.col("receipt_seq"), F.lit(ALL_FILLED))
             .when(F.col("first_seq").isNotNull(), F.lit(TOO_EARLY))
             .when(F.col("alike"), F.lit(MISSPELT)).otherwise(F.lit(NEVER_INVOICED)))
    return rows.select("side", "receipt_seq", "receipt_line_no", cause.alias("cause"), F.col("oldest.seq").alias("suggested_seq"),
                       F.col("oldest.line_no").alias("suggested_line_no"), F.col("oldest.parent_id").alias("suggested_invoice_id"))
