"""Dashboard reports and audits over the reconciled ledger."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions import names, policy
from tallyframe.operators.ingest import document_lines
from tallyframe.operators.reconcile import RECONCILE_SQL

DEC38 = "decimal(38,4)"


def with_total(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (a broadcast of one row)."""
    return df.join(F.broadcast(one_row), F.lit(True), "inner")


def _exposure(qty_total, qty_fulfilled, unit_price):
    """Unfilled quantity times price, exact (products of 4-place decimals have 8 places)."""
    left = (qty_total - qty_fulfilled).cast("decimal(19,4)")
    return (left * unit_price).cast(DEC38)


def invoice_listing(headers: DataFrame, status: DataFrame, doc_type: str) -> DataFrame:
    h = headers.filter(F.col("doc_type") == F.lit(doc_type))
    s = status.filter(F.col("doc_type") == F.lit(doc_type)).select("id", "status")
    return h.select("id", "entity_id", "date", "total").join(s, "id", "left")


def receipt_listing(receipt_headers: DataFrame, doc_type: str) -> DataFrame:
    return receipt_headers.filter(F.col("doc_type") == F.lit(doc_type)).select(
        "id", "inv_id", "date", "amount", "status")


def tracked_lines(progress_all: DataFrame, receipt_lines: DataFrame) -> DataFrame:
    """Invoice lines and matched receipt lines of all four buckets, with their prices."""
    inv = progress_all.select("bucket", "seq", "line_no", "parent_id", "item_name",
                              F.col("qty").alias("qty_total"), "qty_fulfilled", "status", F.col("price").alias("unit_price"))
    rec = receipt_lines.select("bucket", "seq", "line_no", "parent_id", "item_name", "qty_total",
                               F.col("qty_fulfilled").cast(DEC38), "status", "unit_price")
    return inv.unionByName(rec)


def bucket_tracker(progress_all: DataFrame, receipt_lines: DataFrame) -> DataFrame:
    return tracked_lines(progress_all, receipt_lines).drop("unit_price")


def item_fulfillment(progress: DataFrame) -> DataFrame:
    return progress.groupBy("item_name").agg(
        F.sum("qty_total").cast(DEC38).alias("total"),
        F.sum("qty_fulfilled").cast(DEC38).alias("got"))


def debt_exposure_lines(progress: DataFrame) -> DataFrame:
    open_ = progress.filter(F.col("status") != F.lit(policy.COMPLETED))
    return open_.select("seq", "line_no", "parent_id", "item_name",
                        _exposure(F.col("qty_total"), F.col("qty_fulfilled"), F.col("unit_price"))
                        .alias("exposure"))


def debt_exposure_share(exposure_lines: DataFrame) -> DataFrame:
    """Outstanding money per item and its share of the whole.

    The grand total is a one-row aggregate joined to every item: a broadcast
    whose size is fixed at one row whatever the data size.
    """
    per_item = exposure_lines.groupBy("item_name").agg(F.sum("exposure").cast(DEC38).alias("exposure"))
    total = exposure_lines.agg(F.sum("exposure").alias("_all"))
    return with_total(per_item, total).select(
        "item_name", "exposure",
        # Divide as doubles: a DECIMAL(38,4) quotient keeps only 6 decimal places.
        F.when(F.col("_all") != 0, F.col("exposure").cast("double") / F.col("_all").cast("double"))
        .alias("share"))


def top_exposure_items(share: DataFrame, size: int = 10) -> DataFrame:
    q = share.filter(F.col("exposure").isNotNull() & F.col("item_name").isNotNull())
    top = q.orderBy(F.desc("exposure"), F.asc("item_name")).limit(size)
    w = Window.orderBy(F.desc("exposure"), F.asc("item_name"))
    return top.select(F.row_number().over(w).alias("rank"), "item_name", "exposure", "share")


def payables_exposure(progress_all: DataFrame) -> DataFrame:
    open_ = progress_all.filter((F.col("bucket") == F.lit(policy.BUCKET_PAYABLE_INVOICE))
                                & (F.col("status") != F.lit(policy.COMPLETED)))
    e = _exposure(F.col("qty"), F.col("qty_fulfilled"), F.col("price"))
    return open_.groupBy(F.col("entity_name").alias("vendor_name")).agg(
        F.count(F.lit(1)).alias("open_lines"),
        F.count_distinct("parent_id").alias("open_invoices"),
        F.sum(e).cast(DEC38).alias("exposure"))


def counterparty_exposure(progress_all: DataFrame, scores: DataFrame) -> DataFrame:
    open_ = progress_all.filter((F.col("bucket") == F.lit(policy.BUCKET_RECEIVABLE_INVOICE))
                                & (F.col("status") != F.lit(policy.COMPLETED)))
    e = _exposure(F.col("qty"), F.col("qty_fulfilled"), F.col("price"))
    per = open_.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("open_lines"),
        F.count_distinct("parent_id").alias("open_invoices"),
        F.sum(e).cast(DEC38).alias("exposure"))
    return per.join(scores, "entity_id", "inner").select(
        "entity_id", "name", "open_lines", "open_invoices", "exposure", "merit", "streak")


def open_invoice_age(sent_listing: DataFrame, exposure_lines: DataFrame,
                     as_of: datetime.date | str = "2026-01-01") -> DataFrame:
    open_inv = sent_listing.filter(F.col("status") != F.lit(policy.COMPLETED))
    per = exposure_lines.groupBy(F.col("parent_id").alias("id")).agg(
        F.count(F.lit(1)).alias("open_lines"), F.sum("exposure").cast(DEC38).alias("exposure"))
    return open_inv.join(per, "id", "left").select(
        "id", "entity_id", "date", "status",
        F.coalesce(F.col("open_lines"), F.lit(0)).cast("bigint").alias("open_lines"), "exposure",
        F.datediff(F.lit(str(as_of)).cast("date"), F.col("date")).cast("int").alias("age_days"))


def counterparty_activity(headers: DataFrame, matches: DataFrame) -> DataFrame:
    def n(t):
        return F.count_if(F.col("doc_type") == F.lit(t)).alias(t)
    docs = headers.groupBy("entity_id").agg(
        F.first("entity_name").alias("name"), n(policy.INVOICE_SENT), n(policy.INVOICE_RECEIVED),
        n(policy.RECEIPT_SENT), n(policy.RECEIPT_RECEIVED),
        F.sum(F.when(F.col("doc_type") == F.lit(policy.INVOICE_SENT), F.col("total")))
        .cast(DEC38).alias("invoiced_to_them"),
        F.sum(F.when(F.col("doc_type") == F.lit(policy.INVOICE_RECEIVED), F.col("total")))
        .cast(DEC38).alias("invoiced_by_them"))
    lines = matches.groupBy("entity_id").agg(
        F.count_if(F.col("invoice_seq").isNotNull()).alias("matched_receipt_lines"),
        F.count_if(F.col("invoice_seq").isNull()).alias("orphan_receipt_lines"))
    return docs.join(lines, "entity_id", "left").select(
        "entity_id", "name", policy.INVOICE_SENT, policy.INVOICE_RECEIVED, policy.RECEIPT_SENT,
        policy.RECEIPT_RECEIVED, "invoiced_to_them", "invoiced_by_them",
        F.coalesce(F.col("matched_receipt_lines"), F.lit(0)).cast("bigint").alias("matched_receipt_lines"),
        F.coalesce(F.col("orphan_receipt_lines"), F.lit(0)).cast("bigint").alias("orphan_receipt_lines"))


def payment_lag(matches: DataFrame, invoice_docs: DataFrame) -> DataFrame:
    """Per client: days from invoice processing to receipt processing over matched lines."""
    m = matches.filter((F.col("side") == F.lit(policy.SIDE_RECEIVABLE)) & F.col("invoice_seq").isNotNull())
    inv = invoice_docs.select(F.col("seq").alias("invoice_seq"),
                              F.col("processed_at").alias("_inv_at"),
                              F.col("entity_name").alias("_client"))
    j = m.join(inv, "invoice_seq", "inner").withColumn(
        "_lag", F.datediff(F.to_date("processed_at"), F.to_date("_inv_at")))
    return j.groupBy(F.col("_client").alias("entity_name")).agg(
        F.count(F.lit(1)).alias("matched_lines"), F.avg("_lag").cast("double").alias("avg_lag_days"),
        F.max("_lag").cast("int").alias("max_lag_days"))


def receipt_coverage(matches: DataFrame) -> DataFrame:
    zero = F.lit(0).cast(DEC38)
    matched = F.col("invoice_seq").isNotNull()
    return matches.groupBy("doc_type", F.col("receipt_id").alias("id")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(matched).alias("matched_lines"),
        F.count_if(~matched).alias("orphan_lines"),
        F.coalesce(F.sum("qty_received"), zero).cast(DEC38).alias("qty_received"),
        F.coalesce(F.sum(F.when(matched, F.col("qty_received"))), zero).cast(DEC38).alias("qty_matched"),
        F.coalesce(F.sum(F.when(~matched, F.col("qty_received"))), zero).cast(DEC38).alias("qty_orphan"))


def late_documents(headers: DataFrame, max_days: int = 90) -> DataFrame:
    h = headers.filter(F.col("date").isNotNull()).withColumn("processed_on", F.to_date("processed_at"))
    h = h.withColumn("lag_days", F.datediff("processed_on", "date").cast("int"))
    kind = (F.when(F.col("lag_days") > F.lit(max_days), F.lit("back_dated"))
            .when(F.col("lag_days") < 0, F.lit("future_dated")))
    return h.withColumn("kind", kind).filter(F.col("kind").isNotNull()).select(
        "doc_type", "id", "entity_id", "date", "processed_on", "lag_days", "kind")


def audit_sample(headers: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each stored invoice independently with probability ``fraction``.

    The draw is a hash of the invoice key and the seed, so the same seed and
    input select the same rows however the data is partitioned.
    """
    inv = headers.filter(F.col("doc_type").isin(*policy.INVOICE_TYPES))
    h = F.xxhash64(F.col("doc_type"), F.col("id"), F.lit(int(seed)))
    u = (F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52)))
    return inv.filter(u < F.lit(float(fraction))).select("doc_type", "id", "entity_id")


def approx_distinct_items(open_lines: DataFrame, log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct item names per counterparty."""
    docs = log.filter("stored").select("seq", "entity_id", F.col("entity_name").alias("name"))
    lines = open_lines.filter(F.col("item_name").isNotNull()).select("seq", "item_name")
    return lines.join(docs, "seq", "inner").groupBy("entity_id", "name").agg(
        F.approx_count_distinct("item_name", rsd).cast("bigint").alias("distinct_items"))


def exposure_quantiles(exposure_lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    qs = [0.5, 0.9, 0.99]
    e = exposure_lines.filter(F.col("exposure").isNotNull())
    agg = e.agg(F.percentile_approx(F.col("exposure").cast("double"), qs, accuracy).alias("_q"))
    return agg.select(F.posexplode(F.coalesce(F.col("_q"), F.array(*[F.lit(None).cast("double")] * 3)))
                      .alias("_i", "exposure")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("exposure").cast("double"))


def heavy_items(open_lines: DataFrame, support: float = 0.01) -> DataFrame:
    """Items carrying at least ``support`` of all named invoice lines, with their line counts.

    Counts are exact: a partially aggregated group-by shuffles one row per item
    and map task, which is already as cheap as a sketch for this purpose.
    """
    lines = open_lines.filter(F.col("item_name").isNotNull())
    counts = lines.groupBy("item_name").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = lines.agg(F.count(F.lit(1)).alias("_n"))
    return with_total(counts, total).filter(
        F.col("approx_lines") >= F.lit(support) * F.col("_n")).select("item_name", "approx_lines")


def name_variants(names_df: DataFrame, name_col: str) -> DataFrame:
    """Group distinct exact names by folded form; keep forms shared by two or more names."""
    distinct = names_df.select(F.col(name_col).alias("name")).filter(F.col("name").isNotNull()).distinct()
    folded = distinct.withColumn("folded_name", names.folded_name(F.col("name")))
    return folded.groupBy("folded_name").agg(
        F.count(F.lit(1)).alias("variants"),
        F.array_sort(F.collect_list("name")).alias("names")).filter(F.col("variants") >= 2)


def entity_name_variants(registry: DataFrame, log: DataFrame) -> DataFrame:
    v = name_variants(registry, "name")
    members = v.select("folded_name", F.explode("names").alias("entity_name"))
    scans = log.filter(F.col("outcome") == F.lit(policy.PARSED)).groupBy("entity_name").agg(
        F.count(F.lit(1)).alias("_scans"))
    per = members.join(scans, "entity_name", "left").groupBy("folded_name").agg(
        F.sum(F.coalesce(F.col("_scans"), F.lit(0))).cast("bigint").alias("scans"))
    return v.join(per, "folded_name", "inner").select("folded_name", "variants", "names", "scans")


def counterparty_name_merge(scores: DataFrame) -> DataFrame:
    """Merit per counterparty once names that differ only in case, spacing or Unicode form are one.

    The starting merit counts once; changes add up over all exact names.
    """
    start = F.lit(policy.START_MERIT).cast("bigint")
    return scores.groupBy(names.folded_name(F.col("name")).alias("folded_name")).agg(
        F.min("entity_id").alias("entity_id"), F.count(F.lit(1)).alias("variants"),
        (start + F.sum(F.col("merit") - start)).alias("merit"))


def stale_open_lines(exposure_lines: DataFrame, log: DataFrame, as_of: datetime.date, days: int) -> DataFrame:
    """Open receivable lines whose invoice was processed more than ``days`` days before ``as_of``."""
    opened = log.filter("stored").select("seq", "entity_id", "entity_name", F.to_date("processed_at").alias("opened_on"))
    aged = exposure_lines.join(opened, "seq").withColumn("age_days", F.datediff(F.lit(as_of), "opened_on"))
    return aged.filter(F.col("age_days") > days).select(
        "seq", "line_no", "parent_id", "entity_id", "entity_name", "item_name", "opened_on", "age_days", "exposure")


def double_billing(log: DataFrame) -> DataFrame:
    """Groups of invoices that bill one party for the same items under different ids.

    Party and item names are compared in folded form, items in any order; dates and stated
    totals do not matter.  ``excess`` is what paying all of a group costs beyond one invoice.
    """
    lines = document_lines(log, policy.INVOICE_TYPES)
    plain = lines.select(F.explode(F.array("entity_name", "item_name")).alias("name")).filter("name IS NOT NULL").distinct()
    folded = plain.withColumn("folded", names.folded_name(F.col("name")))
    parties = folded.select(F.col("name").alias("entity_name"), F.col("folded").alias("folded_name"))
    items = folded.select(F.col("name").alias("item_name"), F.col("folded").alias("folded_item"))
    bills = lines.join(items, "item_name", "left").groupBy("seq", "doc_type", "parent_id", "entity_name").agg(
        F.sort_array(F.collect_list(F.struct("folded_item", "qty", "price"))).alias("items"),
        F.sum(F.col("qty") * F.col("price")).cast("decimal(38,8)").alias("amount"))
    return bills.join(parties, "entity_name").groupBy("doc_type", "folded_name", "items").agg(
        F.min("seq").alias("first_seq"), F.array_sort(F.collect_list("parent_id")).alias("ids"),
        F.count(F.lit(1)).alias("invoices"), F.max("amount").alias("amount"), F.sum("amount").alias("billed")).filter("invoices > 1").select(
        "first_seq", "doc_type", "folded_name", "ids", "invoices", "amount",
        # A product would be rounded; the difference of two decimal(37,8) is exact.
        (F.col("billed").cast("decimal(37,8)") - F.col("amount").cast("decimal(37,8)")).cast("decimal(38,8)").alias("excess"))


def item_name_variants(open_lines: DataFrame, matches: DataFrame) -> DataFrame:
    inv_counts = open_lines.filter(F.col("item_name").isNotNull()).groupBy("item_name").agg(
        F.count(F.lit(1)).alias("_inv"))
    rec = matches.filter(F.col("item_name").isNotNull()).groupBy("item_name").agg(
        F.count_if(F.col("invoice_seq").isNull()).alias("_orph"))
    per_name = inv_counts.join(rec, "item_name", "full_outer")
    v = name_variants(per_name, "item_name")
    members = v.select("folded_name", F.explode("names").alias("item_name"))
    agg = members.join(per_name, "item_name", "left").groupBy("folded_name").agg(
        F.sum(F.coalesce(F.col("_inv"), F.lit(0))).cast("bigint").alias("invoice_lines"),
        F.sum(F.coalesce(F.col("_orph"), F.lit(0))).cast("bigint").alias("orphan_lines"))
    return v.join(agg, "folded_name", "inner").select(
        "folded_name", "variants", "names", "invoice_lines", "orphan_lines")


# Reference SQL (DuckDB dialect), built on the reconciliation reference SQL.
ITEM_FULFILLMENT_SQL = RECONCILE_SQL + """
SELECT item_name, CAST(sum(qty_total) AS DECIMAL(38,4)) AS total, CAST(sum(qty_fulfilled) AS DECIMAL(38,4)) AS got
FROM progress WHERE side = 'receivable' GROUP BY item_name
"""

_EXPOSURE_LINES_SQL = """
, el AS (
  SELECT seq, line_no, parent_id, item_name,
         CAST(CAST(qty_total - qty_fulfilled AS DECIMAL(20,4)) * unit_price AS DECIMAL(38,4)) AS exposure
  FROM progress WHERE side = 'receivable' AND status <> 'Completed')
"""

DEBT_EXPOSURE_LINES_SQL = RECONCILE_SQL + _EXPOSURE_LINES_SQL + "SELECT * FROM el\n"

DEBT_EXPOSURE_SHARE_SQL = RECONCILE_SQL + _EXPOSURE_LINES_SQL + """
, per AS (SELECT item_name, CAST(sum(exposure) AS DECIMAL(38,4)) AS exposure FROM el GROUP BY item_name),
tot AS (SELECT sum(exposure) AS t FROM el)
SELECT item_name, exposure,
       CASE WHEN t <> 0 THEN CAST(exposure AS DOUBLE) / CAST(t AS DOUBLE) END AS share
FROM per, tot
"""

RECEIPT_COVERAGE_SQL = RECONCILE_SQL + """
SELECT doc_type, receipt_id AS id, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE invoice_seq IS NOT NULL) AS BIGINT) AS matched_lines,
       CAST(count(*) FILTER (WHERE invoice_seq IS NULL) AS BIGINT) AS orphan_lines,
       CAST(coalesce(sum(qty_received), 0) AS DECIMAL(38,4)) AS qty_received,
       CAST(coalesce(sum(qty_received) FILTER (WHERE invoice_seq IS NOT NULL), 0) AS DECIMAL(38,4)) AS qty_matched,
       CAST(coalesce(sum(qty_received) FILTER (WHERE invoice_seq IS NULL), 0) AS DECIMAL(38,4)) AS qty_orphan
FROM fifo GROUP BY doc_type, receipt_id
"""

INVOICE_STATUS_SQL = RECONCILE_SQL + """
, per AS (
  SELECT seq, count(*) AS n, count(*) FILTER (WHERE status <> 'Completed') AS open_lines,
         count(*) FILTER (WHERE status <> 'Incomplete') AS touched
  FROM progress GROUP BY seq)
SELECT d.doc_type, d.doc_id AS id, CAST(coalesce(p.n, 0) AS INTEGER) AS line_count,
       CAST(coalesce(p.open_lines, 0) AS INTEGER) AS open_lines,
       CASE WHEN coalesce(p.touched, 0) = 0 THEN 'Incomplete' WHEN p.open_lines = 0 THEN 'Completed'
            ELSE 'Partial' END AS status
FROM d LEFT JOIN per p ON p.seq = d.seq
WHERE d.stored AND d.doc_type IN ('inv_rec', 'inv_sent')
"""
