"""What a batch of new documents changes in a stored ledger, table by table.

Each function returns only rows that are new or have changed.  They start from what the ledger keeps anyway:
open lines with the quantity they received, error streaks, and last prices of the vendors and items in the batch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F

from tallyframe.functions import policy
from tallyframe.functions.running import bucket_width
from tallyframe.operators import merit, pricing
from tallyframe.operators.ledger_check import LINES_OF
from tallyframe.operators.reconcile import invoice_lines_in, match_receipts, receipt_lines_in

DEC38 = "decimal(38,4)"
SIDES = {policy.BUCKET_PAYABLE_INVOICE: policy.SIDE_PAYABLE, policy.BUCKET_RECEIVABLE_INVOICE: policy.SIDE_RECEIVABLE}


def new_entities(documents: DataFrame, parties: DataFrame) -> DataFrame:
    """``(id, name)`` of the counterparties that no earlier document named."""
    seen = documents.filter(F.col("outcome") == policy.PARSED).groupBy(F.col("entity_name").alias("name")).agg(F.min("seq").alias("id"))
    return seen.join(parties.select("name"), "name", "left_anti").select("id", "name")


def _stored_lines(tables: Mapping[str, DataFrame]) -> DataFrame:
    both = [tables[bucket].withColumn("side", F.lit(side)) for bucket, side in SIDES.items()]
    return both[0].unionByName(both[1])


def open_lines_and_new(log: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The lines that receipts of the batch can fill: open ones of the same items, and those of the batch."""
    wanted = receipt_lines_in(log).select("side", "item_name").distinct()
    old = _stored_lines(tables).filter(F.col("status") != policy.COMPLETED).join(wanted, ["side", "item_name"], "left_semi")
    columns = ["side", "seq", "line_no", "parent_id", "item_name"]
    new = invoice_lines_in(log).select(*columns, "qty", F.lit(0).cast(DEC38).alias("filled"), "price", F.lit(policy.INCOMPLETE).alias("status"))
    return new.unionByName(old.select(*columns, F.col("qty_total").alias("qty"), F.col("qty_fulfilled").alias("filled"),
                                      F.col("unit_price").alias("price"), "status"))


def match_batch(log: DataFrame, lines: DataFrame) -> DataFrame:
    """Receipt lines of the batch with the invoice line each went to."""
    return match_receipts(lines.drop("price", "status"), receipt_lines_in(log))


def changed_lines(log: DataFrame, lines: DataFrame, matches: DataFrame) -> DataFrame:
    """Invoice lines that are new or received something, as the bucket tables hold them, with their ``side``."""
    got = matches.filter("invoice_seq IS NOT NULL").groupBy(F.col("invoice_seq").alias("seq"), F.col("invoice_line_no").alias("line_no")).agg(
        F.sum("qty_received").alias("got"))
    new = log.select("seq", F.lit(True).alias("is_new"))
    touched = lines.join(got, ["seq", "line_no"], "left").join(new, "seq", "left").filter("got IS NOT NULL OR is_new")
    total = (F.col("filled") + F.coalesce("got", F.lit(0))).cast(DEC38)
    status = F.when(F.col("got").isNull(), F.col("status")).when(total >= F.col("qty"), F.lit(policy.COMPLETED)).otherwise(F.lit(policy.PARTIAL))
    return touched.select("side", "seq", "line_no", "parent_id", "item_name", F.col("qty").alias("qty_total"),
                          total.alias("qty_fulfilled"), F.col("price").alias("unit_price"), status.alias("status"))


def changed_invoices(headers: DataFrame, lines: DataFrame, tables: Mapping[str, DataFrame], doc_type: str) -> DataFrame:
    """Invoices of one type that are new or whose status changed.

    ``headers`` holds those of the batch, ``lines`` the changed lines of both sides.
    """
    bucket = LINES_OF[doc_type]
    mine = lines.filter(F.col("side") == SIDES[bucket])
    columns = tables[doc_type].columns
    touched = mine.select("seq").distinct()
    new = headers.filter(F.col("doc_type") == doc_type).select(*columns, F.lit(None).cast("string").alias("before"))
    candidates = new.unionByName(tables[doc_type].join(touched, "seq", "left_semi").withColumn("before", F.col("status")))
    key = ["seq", "line_no"]
    others = tables[bucket].join(touched, "seq", "left_semi").join(mine.select(key), key, "left_anti").select(*key, "status")
    counts = others.unionByName(mine.select(*key, "status")).groupBy("seq").agg(
        F.count_if(F.col("status") != policy.COMPLETED).alias("open"), F.count_if(F.col("status") != policy.INCOMPLETE).alias("filled"))
    status = F.when(F.coalesce("filled", F.lit(0)) == 0, F.lit(policy.INCOMPLETE)).when(F.col("open") == 0, F.lit(policy.COMPLETED)).otherwise(F.lit(policy.PARTIAL))
    now = candidates.join(counts, "seq", "left").withColumn("status", status)
    return now.filter(~F.col("status").eqNullSafe(F.col("before"))).select(columns)


def batch_streaks(log: DataFrame, parties: DataFrame) -> DataFrame:
    """Error streaks of the scans in the batch, going on from those the ledger holds."""
    streaks = merit.error_streak(log)
    clean = streaks.filter("NOT is_error").groupBy("entity_name").agg(F.min("seq").alias("first_clean"))
    before = parties.select(F.col("name").alias("entity_name"), F.col("streak").alias("before"))
    rows = streaks.join(clean, "entity_name", "left").join(before, "entity_name", "left")
    goes_on = F.col("first_clean").isNull() | (F.col("seq") < F.col("first_clean"))
    return rows.withColumn("streak", F.col("streak") + F.when(goes_on, F.coalesce("before", F.lit(0))).otherwise(F.lit(0))).select(streaks.columns)


def batch_fairness(log: DataFrame, known: DataFrame, rates: DataFrame) -> DataFrame:
    """Judged repeat prices of the batch; the last price before it comes from the ``known`` documents."""
    new, pair = pricing.received_price_lines(log), ["vendor_name", "item_name"]
    names = new.select(F.col("vendor_name").alias("entity_name")).distinct()
    vendors = known.filter("stored").join(names, "entity_name", "left_semi").withColumn("entity_id", F.lit(None).cast("long"))
    old = pricing.received_price_lines(vendors).join(new.select(pair).distinct(), pair, "left_semi")
    rest = [c for c in new.columns if c not in pair]
    last = old.groupBy(pair).agg(F.max_by(F.struct(*rest), F.struct("seq", "line_no")).alias("last")).select(*pair, "last.*")
    # The first line of a pair is never judged, so the old ones only lend their price.
    return pricing.judge(pricing.previous_price(new.unionByName(last), bucket_width(log)), rates, log)


def new_events(log: DataFrame, streaks: DataFrame, fairness: DataFrame, adjustments: DataFrame, parties: DataFrame, trail: DataFrame) -> DataFrame:
    """Merit events that are new, or that name a counterparty the ledger did not know before."""
    registry = parties.select("id", "name")
    events = merit.merit_events(log, streaks, pricing.price_penalty(fairness), adjustments, registry)
    key = ["seq", "step", "line_no"]
    known = trail.filter(F.col("step") == policy.STEP_MANUAL).select(*key, F.coalesce("entity_id", F.lit(-1)).alias("known"))
    same = F.col("known").eqNullSafe(F.coalesce("entity_id", F.lit(-1)))
    return events.join(known, key, "left").filter(~same).select(events.columns)


def changed_parties(parties: DataFrame, events: DataFrame, streaks: DataFrame) -> DataFrame:
    """Counterparties with a new event or scan; ``parties`` includes those that are new."""
    change = events.filter("entity_id IS NOT NULL").groupBy(F.col("entity_id").alias("id")).agg(F.sum("change").alias("change"))
    now = merit.current_streak(streaks).select(F.col("entity_name").alias("name"), F.col("streak").alias("now"))
    rows = parties.join(change, "id", "left").join(now, "name", "left").filter("change IS NOT NULL OR now IS NOT NULL")
    return rows.select("id", "name", (F.col("merit") + F.coalesce("change", F.lit(0))).alias("merit"), F.coalesce("now", "streak").alias("streak"))


def changed_prices(log: DataFrame, lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """The market index of the items on received invoices of the batch, over all their lines.

    ``lines`` and ``invoices`` are the stored tables of received invoices before the batch.
    """
    new = pricing.received_price_lines(log).select("item_name", "price", "doc_date")
    old = lines.join(new.select("item_name").distinct(), "item_name", "left_semi").join(invoices.select("seq", "date"), "seq")
    return pricing.mean_prices(new.unionByName(old.select("item_name", F.col("unit_price").alias("price"), F.col("date").alias("doc_date"))))
