"""Reconciliation: receipts fill the oldest open invoice line of the same item.

Rules, per side and per exact item name, in arrival (``seq``, ``line_no``) order:
each receipt line goes whole to the oldest invoice line that arrived earlier,
has a quantity and is not yet Completed.  That line becomes Completed once its
fulfilled quantity reaches its total, otherwise Partial; excess is never passed
on.  A receipt line with no such line, or with no name or quantity, is an
orphan and is never retried.

Because excess stays on the line that received it, the usual recipe of joining
two running totals gives wrong answers; the matching is a sequential scan per
item instead.  Spark hash-partitions the lines and receipts by (side, item),
sorts each partition, and a pandas iterator walks it carrying only the open
lines of the current item.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions import policy
from tallyframe.functions.fifo import SCALE, LineQueue
from tallyframe.operators.ingest import DOCUMENT_LOG_SQL, document_lines

DEC = "decimal(18,4)"
DEC38 = "decimal(38,4)"

SIDES = {
    policy.SIDE_RECEIVABLE: (policy.INVOICE_SENT, policy.RECEIPT_SENT),
    policy.SIDE_PAYABLE: (policy.INVOICE_RECEIVED, policy.RECEIPT_RECEIVED),
}

MATCH_COLUMNS = ["receipt_seq", "receipt_line_no", "receipt_id", "item_name", "qty_received",
                 "unit_price", "invoice_seq", "invoice_line_no", "invoice_id",
                 "fulfilled_after", "status_after"]

_SCAN_SCHEMA = T.StructType([
    T.StructField("side", T.StringType()),
    T.StructField("receipt_seq", T.LongType()),
    T.StructField("receipt_line_no", T.IntegerType()),
    T.StructField("receipt_id", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("qty_scaled", T.LongType()),
    T.StructField("price_scaled", T.LongType()),
    T.StructField("invoice_seq", T.LongType()),
    T.StructField("invoice_line_no", T.IntegerType()),
    T.StructField("invoice_id", T.StringType()),
    T.StructField("fulfilled_scaled", T.LongType()),
    T.StructField("status_after", T.StringType()),
])

# Receipt attributes that ride through the scan unchanged, so its output needs no join back.
_CARRIED = ["doc_type", "processed_at", "entity_id"]


def _scaled(c):
    return (c * F.lit(SCALE)).cast("bigint")


def _side_of(doc_type):
    expr = None
    for side, types in SIDES.items():
        cond = doc_type.isin(*types)
        expr = F.when(cond, F.lit(side)) if expr is None else expr.when(cond, F.lit(side))
    return expr


def receipt_lines_in(log: DataFrame) -> DataFrame:
    """Item lines of stored receipts of both sides."""
    lines = document_lines(log, policy.RECEIPT_TYPES)
    return lines.select(_side_of(F.col("doc_type")).alias("side"), "doc_type",
                        F.col("seq").alias("receipt_seq"),
                        F.col("line_no").alias("receipt_line_no"),
                        F.col("parent_id").alias("receipt_id"), "item_name",
                        F.col("qty").alias("qty_received"), F.col("price").alias("unit_price"),
                        "processed_at", "entity_id")


def invoice_lines_in(log: DataFrame) -> DataFrame:
    lines = document_lines(log, policy.INVOICE_TYPES)
    return lines.withColumn("side", _side_of(F.col("doc_type")))


def _scan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk one sorted partition; the queue is reset whenever (side, item) changes."""
    key = None
    queue = LineQueue()
    for pdf in batches:
        is_receipt = (pdf["kind"] == 1).to_numpy()
        hits = []
        cols = (pdf["side"].tolist(), pdf["item_name"].tolist(), pdf["kind"].tolist(),
                pdf["seq"].tolist(), pdf["line_no"].tolist(), pdf["parent_id"].tolist(),
                pdf["qty_scaled"].tolist(), pdf["filled_scaled"].tolist())
        for side, item, kind, seq, line_no, parent, qty, filled in zip(*cols):
            if (side, item) != key:
                key = (side, item)
                queue = LineQueue()
            if kind == 0:
                queue.open_line(seq, line_no, parent, qty, filled)
            else:
                hits.append(queue.receive(qty))
        rec = pdf.loc[is_receipt]
        yield pd.DataFrame({
            "side": rec["side"].to_numpy(),
            "receipt_seq": rec["seq"].to_numpy(),
            "receipt_line_no": rec["line_no"].to_numpy(),
            "receipt_id": rec["parent_id"].to_numpy(),
            "item_name": rec["item_name"].to_numpy(),
            "qty_scaled": rec["qty_scaled"].to_numpy(),
            "price_scaled": pd.Series(rec["price_scaled"].to_numpy(), dtype="Int64").mask(
                rec["price_null"].to_numpy()).array,
            "invoice_seq": pd.array([h and h[0] for h in hits], dtype="Int64"),
            "invoice_line_no": pd.array([h and h[1] for h in hits], dtype="Int32"),
            "invoice_id": pd.array([h and h[2] for h in hits], dtype="object"),
            "fulfilled_scaled": pd.array([h and h[3] for h in hits], dtype="Int64"),
            "status_after": pd.array([h and h[4] for h in hits], dtype="object"),
            **{c: rec[c].to_numpy() for c in _CARRIED},
        })


def match_receipts(invoice_lines: DataFrame, receipt_lines: DataFrame) -> DataFrame:
    """Match receipt lines to invoice lines; both sides in one pass.

    ``invoice_lines``: side, seq, line_no, parent_id, item_name, qty, and
    optionally ``filled`` (quantity already received by a still-open line, as
    carried by a stream between micro-batches; 0 when absent).
    ``receipt_lines``: side, receipt_seq, receipt_line_no, receipt_id, item_name,
    qty_received, unit_price.  Returns one row per receipt line with the
    reconciliation columns plus ``side``.
    """
    filled = (_scaled(F.col("filled")) if "filled" in invoice_lines.columns
              else F.lit(0).cast("bigint"))
    lines = invoice_lines.filter(F.col("item_name").isNotNull() & F.col("qty").isNotNull()) \
        .select("side", "item_name", F.lit(0).alias("kind"), "seq", "line_no", "parent_id",
                _scaled(F.col("qty")).alias("qty_scaled"), filled.alias("filled_scaled"),
                F.lit(0).cast("bigint").alias("price_scaled"), F.lit(True).alias("price_null"),
                # Line rows carry placeholders: a null in a long column would reach pandas as
                # float64 and lose digits of the receipt rows sharing the batch.
                F.lit(None).cast("string").alias("doc_type"),
                F.lit(None).cast(receipt_lines.schema["processed_at"].dataType).alias("processed_at"),
                F.lit(0).cast("bigint").alias("entity_id"))
    scannable = F.col("item_name").isNotNull() & F.col("qty_received").isNotNull()
    receipts = receipt_lines.filter(scannable).select(
        "side", "item_name", F.lit(1).alias("kind"), F.col("receipt_seq").alias("seq"),
        F.col("receipt_line_no").alias("line_no"), F.col("receipt_id").alias("parent_id"),
        _scaled(F.col("qty_received")).alias("qty_scaled"), F.lit(0).cast("bigint").alias("filled_scaled"),
        F.coalesce(_scaled(F.col("unit_price")), F.lit(0).cast("bigint")).alias("price_scaled"),
        F.col("unit_price").isNull().alias("price_null"), "doc_type", "processed_at",
        F.col("entity_id").cast("bigint").alias("entity_id"))
    events = lines.unionByName(receipts)
    schema = T.StructType(_SCAN_SCHEMA.fields + [events.schema[c] for c in _CARRIED])
    scanned = (events.repartition("side", "item_name")
               .sortWithinPartitions("side", "item_name", "seq", "line_no")
               .mapInPandas(_scan_partition, schema))

    def unscale(c, t):
        return (F.col(c).cast("decimal(38,0)") / F.lit(SCALE)).cast(t)

    matched = scanned.select(
        "side", "receipt_seq", "receipt_line_no", *_CARRIED, "receipt_id", "item_name",
        unscale("qty_scaled", DEC).alias("qty_received"), unscale("price_scaled", DEC).alias("unit_price"),
        "invoice_seq", "invoice_line_no", "invoice_id",
        unscale("fulfilled_scaled", DEC38).alias("fulfilled_after"), "status_after")
    orphans = receipt_lines.filter(~scannable).select(
        "*", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("invoice_seq", "bigint"), ("invoice_line_no", "int"), ("invoice_id", "string"),
            ("fulfilled_after", DEC38), ("status_after", "string"))])
    return matched.unionByName(orphans.select(*matched.columns))


def reconcile_both(log: DataFrame) -> DataFrame:
    """Match results of both sides: ``side`` plus the reconciliation columns."""
    return match_receipts(invoice_lines_in(log), receipt_lines_in(log))


def side_matches(matches: DataFrame, side: str) -> DataFrame:
    return matches.filter(F.col("side") == F.lit(side)).select(*MATCH_COLUMNS)


def line_progress(invoice_lines: DataFrame, matches: DataFrame) -> DataFrame:
    """Fulfilled quantity and status of each invoice line after all matches."""
    assigned = (matches.filter(F.col("invoice_seq").isNotNull())
                .groupBy(F.col("invoice_seq").alias("seq"), F.col("invoice_line_no").alias("line_no"))
                .agg(F.sum("qty_received").cast(DEC38).alias("_got"), F.count(F.lit(1)).alias("_n")))
    joined = invoice_lines.join(assigned, ["seq", "line_no"], "left")
    status = (F.when(F.col("_n").isNull(), F.lit(policy.INCOMPLETE))
              .when(F.col("_got") >= F.col("qty"), F.lit(policy.COMPLETED))
              .otherwise(F.lit(policy.PARTIAL)))
    return joined.select(
        "*", F.coalesce(F.col("_got"), F.lit(0).cast(DEC38)).alias("qty_fulfilled"),
        status.alias("status")).drop("_got", "_n")


def bucket_progress(log: DataFrame, matches: DataFrame) -> DataFrame:
    """Receivable invoice lines with fulfilled quantity and status."""
    lines = invoice_lines_in(log).filter(F.col("side") == F.lit(policy.SIDE_RECEIVABLE))
    receivable = matches.filter(F.col("side") == F.lit(policy.SIDE_RECEIVABLE))
    prog = line_progress(lines, receivable)
    return prog.select("seq", "line_no", "parent_id", "item_name", F.col("qty").alias("qty_total"),
                       "qty_fulfilled", F.col("price").alias("unit_price"), "status")


def all_line_progress(log: DataFrame, matches: DataFrame) -> DataFrame:
    """Invoice lines of both sides with progress; carries side, bucket and invoice attributes."""
    prog = line_progress(invoice_lines_in(log), matches)
    bucket = F.when(F.col("side") == F.lit(policy.SIDE_RECEIVABLE),
                    F.lit(policy.BUCKET_RECEIVABLE_INVOICE)).otherwise(F.lit(policy.BUCKET_PAYABLE_INVOICE))
    return prog.withColumn("bucket", bucket)


def orphan_receipts(matches: DataFrame) -> DataFrame:
    return matches.filter(F.col("invoice_seq").isNull()).select(
        "side", "receipt_seq", "receipt_line_no", "receipt_id", "item_name", "qty_received",
        "unit_price")


def receipt_bucket_lines(matches: DataFrame) -> DataFrame:
    """Matched receipt lines as Completed rows of the receipt-side buckets."""
    bucket = F.when(F.col("side") == F.lit(policy.SIDE_RECEIVABLE),
                    F.lit(policy.BUCKET_RECEIVABLE_RECEIPT)).otherwise(F.lit(policy.BUCKET_PAYABLE_RECEIPT))
    return matches.filter(F.col("invoice_seq").isNotNull()).select(
        bucket.alias("bucket"), F.col("receipt_seq").alias("seq"),
        F.col("receipt_line_no").alias("line_no"), F.col("receipt_id").alias("parent_id"),
        "item_name", F.col("qty_received").alias("qty_total"),
        F.col("qty_received").alias("qty_fulfilled"), "unit_price",
        F.lit(policy.COMPLETED).alias("status"))


def receipt_headers(matches: DataFrame) -> DataFrame:
    """One Completed header per receipt with a matched line, named after its first matched line."""
    m = matches.filter(F.col("invoice_seq").isNotNull())
    amount = (F.col("qty_received") * F.col("unit_price")).cast("decimal(38,8)")
    agg = m.groupBy("doc_type", F.col("receipt_id").alias("id")).agg(
        F.min_by(F.struct("invoice_id", amount.alias("amount")), "receipt_line_no").alias("_first"),
        F.sum(amount).alias("_matched"),
        F.first("processed_at").alias("_at"))
    return agg.select("doc_type", "id", F.col("_first.invoice_id").alias("inv_id"),
                      F.to_date("_at").alias("date"),
                      F.col("_first.amount").cast(DEC38).alias("amount"),
                      F.col("_matched").cast(DEC38).alias("matched_amount"),
                      F.lit(policy.COMPLETED).alias("status"))


def oldest_open_line(progress: DataFrame) -> DataFrame:
    """Per item, the open receivable line with the smallest (seq, line_no)."""
    open_ = progress.filter(F.col("item_name").isNotNull() & F.col("qty_total").isNotNull()
                            & (F.col("status") != F.lit(policy.COMPLETED)))
    first = open_.groupBy("item_name").agg(F.min(F.struct("seq", "line_no")).alias("_k"))
    return open_.join(first.select("item_name", F.col("_k.seq").alias("seq"),
                                   F.col("_k.line_no").alias("line_no")),
                      ["item_name", "seq", "line_no"], "inner").select(
        "item_name", "seq", "line_no", "parent_id", "qty_total", "qty_fulfilled", "status")


def invoice_status(log: DataFrame, progress_all: DataFrame) -> DataFrame:
    """Per stored invoice: line count, open lines and roll-up status."""
    per_doc = progress_all.groupBy("seq").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(F.col("status") != F.lit(policy.COMPLETED)).alias("_open"),
        F.count_if(F.col("status") != F.lit(policy.INCOMPLETE)).alias("_touched"))
    docs = log.filter(F.col("stored") & F.col("doc_type").isin(*policy.INVOICE_TYPES)) \
        .select("doc_type", F.col("doc_id").alias("id"), "seq")
    j = docs.join(per_doc, "seq", "left")
    status = (F.when(F.coalesce(F.col("_touched"), F.lit(0)) == 0, F.lit(policy.INCOMPLETE))
              .when(F.col("_open") == 0, F.lit(policy.COMPLETED))
              .otherwise(F.lit(policy.PARTIAL)))
    return j.select("doc_type", "id", F.coalesce(F.col("_lines"), F.lit(0)).cast("int").alias("line_count"),
                    F.coalesce(F.col("_open"), F.lit(0)).cast("int").alias("open_lines"),
                    status.alias("status"))


# Reference SQL (DuckDB dialect), built on the document log of the ingest reference SQL.
# A recursive walk consumes one receipt line per step for every (side, item) at once,
# carrying the head line number and what it has received; ``fifo`` holds every receipt line.
RECONCILE_SQL = DOCUMENT_LOG_SQL.replace("WITH x AS", "WITH RECURSIVE x AS", 1) + """
, dl AS (
  SELECT seq, doc_type, doc_id, processed_at, entity_id, entity_name,
         unnest(json_extract(txt, '$.items[*]')) AS e,
         unnest(range(CAST(json_array_length(txt, '$.items') AS BIGINT))) AS line_no
  FROM d WHERE stored AND n_items > 0),
al AS (
  SELECT seq, CAST(line_no AS INTEGER) AS line_no, doc_type, doc_id, processed_at, entity_id, entity_name,
         CASE WHEN doc_type IN ('inv_sent', 'rec_sent') THEN 'receivable' ELSE 'payable' END AS side,
         doc_type IN ('inv_rec', 'inv_sent') AS is_invoice,
         json_extract_string(e, '$.name') AS item_name,
         TRY_CAST(json_extract_string(e, '$.qty') AS DECIMAL(18,4)) AS qty,
         TRY_CAST(json_extract_string(e, '$.price') AS DECIMAL(18,4)) AS price
  FROM dl),
inv AS (
  SELECT side, item_name, seq, line_no, doc_id, qty,
         row_number() OVER (PARTITION BY side, item_name ORDER BY seq, line_no) AS k
  FROM al WHERE is_invoice AND item_name IS NOT NULL AND qty IS NOT NULL),
rec AS (
  SELECT side, item_name, seq, line_no, qty,
         row_number() OVER (PARTITION BY side, item_name ORDER BY seq, line_no) AS j
  FROM al WHERE NOT is_invoice AND item_name IS NOT NULL AND qty IS NOT NULL),
walk AS (
  SELECT DISTINCT side, item_name, CAST(0 AS BIGINT) AS j, CAST(1 AS BIGINT) AS head,
         CAST(0 AS DECIMAL(38,4)) AS filled, CAST(NULL AS BIGINT) AS inv_seq,
         CAST(NULL AS INTEGER) AS inv_line_no, CAST(NULL AS VARCHAR) AS inv_id,
         CAST(NULL AS DECIMAL(38,4)) AS fulfilled_after, CAST(NULL AS VARCHAR) AS status_after
  FROM rec
  UNION ALL
  SELECT w.side, w.item_name, w.j + 1,
         CASE WHEN i.k IS NOT NULL AND w.filled + r.qty >= i.qty THEN w.head + 1 ELSE w.head END,
         CAST(CASE WHEN i.k IS NULL THEN w.filled WHEN w.filled + r.qty >= i.qty THEN 0
                   ELSE w.filled + r.qty END AS DECIMAL(38,4)),
         i.seq, i.line_no, i.doc_id,
         CAST(CASE WHEN i.k IS NOT NULL THEN w.filled + r.qty END AS DECIMAL(38,4)),
         CASE WHEN i.k IS NULL THEN NULL WHEN w.filled + r.qty >= i.qty THEN 'Completed' ELSE 'Partial' END
  FROM walk w
  JOIN rec r ON r.side = w.side AND r.item_name = w.item_name AND r.j = w.j + 1
  LEFT JOIN inv i ON i.side = w.side AND i.item_name = w.item_name AND i.k = w.head AND i.seq < r.seq),
m AS (
  SELECT r.side, r.seq, r.line_no, w.inv_seq, w.inv_line_no, w.inv_id, w.fulfilled_after, w.status_after
  FROM rec r JOIN walk w ON w.side = r.side AND w.item_name = r.item_name AND w.j = r.j),
fifo AS (
  SELECT a.side, a.seq AS receipt_seq, a.line_no AS receipt_line_no, a.doc_id AS receipt_id, a.item_name,
         a.qty AS qty_received, a.price AS unit_price, m.inv_seq AS invoice_seq,
         m.inv_line_no AS invoice_line_no, m.inv_id AS invoice_id, m.fulfilled_after, m.status_after,
         a.doc_type, a.processed_at, a.entity_id
  FROM al a LEFT JOIN m ON m.side = a.side AND m.seq = a.seq AND m.line_no = a.line_no
  WHERE NOT a.is_invoice),
got AS (
  SELECT invoice_seq, invoice_line_no, sum(qty_received) AS got, count(*) AS n
  FROM fifo WHERE invoice_seq IS NOT NULL GROUP BY 1, 2),
progress AS (
  SELECT a.side, a.seq, a.line_no, a.doc_id AS parent_id, a.item_name, a.qty AS qty_total,
         CAST(coalesce(g.got, 0) AS DECIMAL(38,4)) AS qty_fulfilled, a.price AS unit_price,
         CASE WHEN g.n IS NULL THEN 'Incomplete' WHEN g.got >= a.qty THEN 'Completed' ELSE 'Partial' END AS status,
         a.entity_id, a.entity_name
  FROM al a LEFT JOIN got g ON g.invoice_seq = a.seq AND g.invoice_line_no = a.line_no
  WHERE a.is_invoice)
"""

_MATCH_COLUMNS_SQL = """receipt_seq, receipt_line_no, receipt_id, item_name, qty_received, unit_price,
       invoice_seq, invoice_line_no, invoice_id, fulfilled_after, status_after"""

FIFO_RECONCILE_SQL = RECONCILE_SQL + "SELECT " + _MATCH_COLUMNS_SQL + " FROM fifo WHERE side = 'receivable'\n"

PAYABLES_RECONCILE_SQL = RECONCILE_SQL + "SELECT " + _MATCH_COLUMNS_SQL + " FROM fifo WHERE side = 'payable'\n"

ORPHAN_RECEIPTS_SQL = RECONCILE_SQL + """
SELECT side, receipt_seq, receipt_line_no, receipt_id, item_name, qty_received, unit_price
FROM fifo WHERE invoice_seq IS NULL
"""

RECEIPT_LINES_SQL = RECONCILE_SQL + """
SELECT CASE side WHEN 'receivable' THEN 'payment_received_rec' ELSE 'payment_to_be_done_rec' END AS bucket,
       receipt_seq AS seq, receipt_line_no AS line_no, receipt_id AS parent_id, item_name,
       qty_received AS qty_total, qty_received AS qty_fulfilled, unit_price, 'Completed' AS status
FROM fifo WHERE invoice_seq IS NOT NULL
"""

BUCKET_PROGRESS_SQL = RECONCILE_SQL + """
SELECT seq, line_no, parent_id, item_name, qty_total, qty_fulfilled, unit_price, status
FROM progress WHERE side = 'receivable'
"""

OLDEST_OPEN_LINE_SQL = RECONCILE_SQL + """
SELECT item_name, arg_min(seq, (seq, line_no)) AS seq, arg_min(line_no, (seq, line_no)) AS line_no,
       arg_min(parent_id, (seq, line_no)) AS parent_id, arg_min(qty_total, (seq, line_no)) AS qty_total,
       arg_min(qty_fulfilled, (seq, line_no)) AS qty_fulfilled, arg_min(status, (seq, line_no)) AS status
FROM progress
WHERE side = 'receivable' AND item_name IS NOT NULL AND qty_total IS NOT NULL AND status <> 'Completed'
GROUP BY item_name
"""

RECEIPT_HEADERS_SQL = RECONCILE_SQL + """
, firsts AS (
  SELECT doc_type, receipt_id, invoice_id, qty_received * unit_price AS amount,
         row_number() OVER (PARTITION BY doc_type, receipt_id ORDER BY receipt_line_no) AS rn
  FROM fifo WHERE invoice_seq IS NOT NULL)
SELECT f.doc_type, f.receipt_id AS id, first(t.invoice_id) AS inv_id,
       CAST(min(f.processed_at) AS DATE) AS date, CAST(first(t.amount) AS DECIMAL(38,4)) AS amount,
       CAST(sum(f.qty_received * f.unit_price) AS DECIMAL(38,4)) AS matched_amount, 'Completed' AS status
FROM fifo f JOIN firsts t ON t.doc_type = f.doc_type AND t.receipt_id = f.receipt_id AND t.rn = 1
WHERE f.invoice_seq IS NOT NULL GROUP BY f.doc_type, f.receipt_id
"""
