"""Replace documents first read with low confidence by their best rescan, and match anew what that changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tallyframe.functions import policy
from tallyframe.operators.reconcile import invoice_lines_in, match_receipts, receipt_lines_in


def best_rescans(log: DataFrame) -> DataFrame:
    """``(seq, used_seq, total, doc_date, items)``: the version that replaces each stored document ``seq``.

    A stored document of low confidence is replaced by the clean version of the same type, id and party with
    the highest confidence, of equal ones the first.
    """
    same = ["doc_type", "doc_id", "entity_name"]
    clean = log.filter((F.col("outcome") == policy.PARSED) & F.col("doc_type").isNotNull() & ~F.col("is_error"))
    confidence = F.coalesce("confidence_score", F.lit(float(policy.ABSENT_CONFIDENCE)))
    best = clean.groupBy(*same).agg(F.max_by(
        F.struct(F.col("seq").alias("used_seq"), "total", "doc_date", "items"), F.struct(confidence, -F.col("seq"))).alias("best"))
    return log.filter(F.col("stored") & F.col("is_error")).select("seq", *same).join(best, same).select("seq", "best.*")


def _of_items(lines: DataFrame, items: DataFrame, how: str) -> DataFrame:
    """Lines of the given ``(side, item)``, or with ``left_anti`` all others; a missing name counts as an empty one."""
    keyed = lines.withColumn("item", F.coalesce("item_name", F.lit("")))
    return keyed.join(items, ["side", "item"], how).select(lines.columns)


def correct_rescans(log: DataFrame, matches: DataFrame, rescans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The document log and the matches after replacing the documents in ``rescans``, which keep their place in arrival order.

    Only items on a replaced document, before or after, are matched again; all other matches stay as they
    are.  ``log``, ``matches`` and ``rescans`` are read several times, so pass written tables.
    """
    taken = ("total", "doc_date", "items")
    new = rescans.select("seq", "used_seq", *[F.col(c).alias(f"new_{c}") for c in taken])
    corrected = log.join(new, "seq", "left")
    changed = F.col("used_seq").isNotNull()
    corrected = corrected.withColumns({c: F.when(changed, F.col(f"new_{c}")).otherwise(F.col(c)) for c in taken})
    corrected = corrected.withColumn("line_count", F.when(changed, F.coalesce(F.size("items"), F.lit(0))).otherwise(F.col("line_count"))).select(log.columns)

    def lines_of(documents: DataFrame) -> DataFrame:
        rows = documents.join(rescans.select("seq"), "seq", "left_semi")
        return invoice_lines_in(rows).select("side", "item_name").union(receipt_lines_in(rows).select("side", "item_name"))

    items = lines_of(log).union(lines_of(corrected)).select("side", F.coalesce("item_name", F.lit("")).alias("item")).distinct()
    again = match_receipts(_of_items(invoice_lines_in(corrected), items, "left_semi"), _of_items(receipt_lines_in(corrected), items, "left_semi"))
    return corrected, _of_items(matches, items, "left_anti").unionByName(again.select(matches.columns))


def replaced_documents(log: DataFrame, rescans: DataFrame, status_before: DataFrame, status_after: DataFrame) -> DataFrame:
    """One row per replaced document: the version it took, and its total and status before and after."""
    key = ["doc_type", "id"]
    docs = log.select("seq", "doc_type", F.col("doc_id").alias("id"), F.col("total").alias("total_before")).join(
        rescans.select("seq", "used_seq", F.col("total").alias("total_after")), "seq")
    return docs.join(status_before.select(*key, F.col("status").alias("status_before")), key, "left") \
        .join(status_after.select(*key, F.col("status").alias("status_after")), key, "left") \
        .select("seq", "doc_type", "id", "used_seq", "total_before", "total_after", "status_before", "status_after")
