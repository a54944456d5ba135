"""Batch jobs that persist ledger tables.

The results of an input folder live in its *home*, a folder of the session's warehouse
(``spark.sql.warehouse.dir``).  Each job has a folder there; a run writes a new version
into it and makes that the current one when it is complete (``store.read_current`` finds
it), so a later run replaces an earlier one and nobody reads half-written tables.  Merit
events go to one audit trail that all jobs add to.  Expensive shared inputs (the document
log and the match results) are checkpointed first, so a lost executor recomputes from a
reliable copy instead of from the raw responses.
"""

from __future__ import annotations

import datetime
import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import policy
from tallyframe.operators import append, ingest, ledger_check as check, merit, pricing, reading, reconcile, rescans, settlement
from tallyframe.plans.ledger import Ledger, table_path
from tallyframe.session import ship_package
from tallyframe.sources import inflation, scans, store

DEC38 = "decimal(38,4)"
#: Appends after which the tables of a ledger are written whole again.
MOST_LAYERS = 20


def home(spark: SparkSession, folder: str) -> str:
    """Where jobs over an input folder keep their results."""
    name = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tallyframe/{name}"


@contextmanager
def new_version(spark: SparkSession, folder: str, job: str) -> Iterator[str]:
    """A folder for the tables of one run, current once the block ends without an error."""
    root = f"{home(spark, folder)}/{job}"
    version = store.new_version(root)
    yield version
    store.write_current(spark, root, version)


def append_events(spark: SparkSession, events: DataFrame, folder: str) -> None:
    """Add merit events to the audit trail of ``folder``; those already there are left out.

    An event is known by its ``(seq, step, line_no)``, so a repeated job charges nobody twice.
    Jobs that add to the same trail must not run at the same time.
    """
    root = home(spark, folder)
    try:
        known = store.read_table(spark, root, "merit_audit_trail").select("seq", "step", "line_no")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        same = reduce(Column.__and__, [events[c].eqNullSafe(known[c]) for c in known.columns])
        events = events.join(known, same, "left_anti")
    store.write_table(events, root, "merit_audit_trail", mode="append")


def _ledger(spark: SparkSession, folder: str) -> Ledger:
    ship_package(spark)
    return Ledger.from_folder(spark, folder)


def _read_back(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _counts(spark: SparkSession, parts: list[tuple[str, DataFrame]], label: str) -> DataFrame:
    out = None
    for name, df in parts:
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


def _items_json(df: DataFrame) -> DataFrame:
    return df.withColumn("items_json", F.when(F.col("items").isNotNull(), F.to_json("items")))


# ingest -----------------------------------------------------------------------------------

def write_ingest(led: Ledger, out: str) -> dict[str, str]:
    """Write quarantined responses, the parsed document log, stored headers and invoice lines."""
    paths = {k: f"{out}/{k}" for k in ("quarantine", "document_log", "headers", "invoice_lines")}
    ingest.quarantine(led.log).write.mode("overwrite").parquet(paths["quarantine"])
    led.log.filter(F.col("outcome") == F.lit(policy.PARSED)).drop("source") \
        .write.mode("overwrite").parquet(paths["document_log"])
    _items_json(led.headers).drop("items").write.mode("overwrite").parquet(paths["headers"])
    led.open_lines.write.mode("overwrite").parquet(paths["invoice_lines"])
    return paths


def document_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Classify, route and deduplicate every response; persist quarantine, log, headers and lines."""
    led = _ledger(spark, folder)
    with new_version(spark, folder, "ingest") as out:
        paths = write_ingest(led, out)
    log = spark.read.parquet(paths["document_log"])
    quarantined = spark.read.parquet(paths["quarantine"])
    # Parsed rows come from the written log; the rest from the written quarantine.
    parsed = ingest.document_ingest(log)
    rest = quarantined.select(
        "seq", "outcome", *[F.lit(None).cast(parsed.schema[c].dataType).alias(c)
                            for c in ("doc_type", "doc_id", "entity_name", "entity_id", "is_error")],
        F.lit(False).alias("stored"), F.lit(0).alias("line_count"))
    return parsed.unionByName(rest)


# merit and pricing ------------------------------------------------------------------------

def merit_update_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every counterparty; write the entity master and append events to the audit trail."""
    led = _ledger(spark, folder).materialize(merit=True)
    append_events(spark, led.events, folder)
    with new_version(spark, folder, "merit") as out:
        store.write_table(led.scores.withColumnRenamed("entity_id", "id"), out, "entity_master")
    return store.read_table(spark, out, "entity_master").withColumnRenamed("id", "entity_id")


def price_fairness_job(spark: SparkSession, folder: str) -> DataFrame:
    """Judge repeat prices; append a price penalty event per unfair price to the audit trail."""
    led = _ledger(spark, folder)
    with new_version(spark, folder, "pricing") as out:
        fairness = _read_back(spark, led.fairness, f"{out}/price_fairness")
    append_events(spark, merit.price_events(pricing.price_penalty(fairness)), folder)
    return fairness.select(*pricing.FAIRNESS_COLUMNS)


# settlement -------------------------------------------------------------------------------

def targeted_settlement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply targeted payments; write the updated dues and the payments that match no due."""
    ship_package(spark)
    dues = spark.read.parquet(table_path(folder, "due_items"))
    pays = spark.read.parquet(table_path(folder, "settlements"))
    with new_version(spark, folder, "settlement") as out:
        settlement.unmatched_payments(dues, pays).write.mode("overwrite").parquet(f"{out}/unmatched_payments")
        return _read_back(spark, settlement.targeted_settlement(dues, pays), f"{out}/due_items")


# reconciliation ---------------------------------------------------------------------------

def write_reconciliation(led: Ledger, out: str) -> None:
    """Bucket tables after matching, receipt headers, orphans and invoice headers with status."""
    for bucket in (policy.BUCKET_PAYABLE_INVOICE, policy.BUCKET_RECEIVABLE_INVOICE,
                   policy.BUCKET_PAYABLE_RECEIPT, policy.BUCKET_RECEIVABLE_RECEIPT):
        store.write_table(led.tracked_lines.filter(F.col("bucket") == F.lit(bucket)), out, bucket)
    rh = led.receipt_headers
    for t in policy.RECEIPT_TYPES:
        store.write_table(rh.filter(F.col("doc_type") == F.lit(t)), out, t)
    reconcile.orphan_receipts(led.matches).write.mode("overwrite").parquet(f"{out}/orphan_receipts")
    status = led.invoice_status.select("doc_type", "id", "status")
    heads = _items_json(led.headers.drop("status")).join(status, ["doc_type", "id"], "inner")
    for t in policy.INVOICE_TYPES:
        store.write_table(heads.filter(F.col("doc_type") == F.lit(t)), out, t)


def reconcile_run(spark: SparkSession, folder: str) -> DataFrame:
    """Match all receipts on both sides, persist the results and report every invoice's status."""
    led = _ledger(spark, folder).materialize()
    with new_version(spark, folder, "reconcile") as out:
        status = _read_back(spark, led.invoice_status, f"{out}/invoice_status")
        led.__dict__["invoice_status"] = status
        write_reconciliation(led, out)
    return status


def rescan_correction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace documents first read with low confidence by their best rescan and bring matching up to date.

    Writes the corrected headers and invoice lines, line progress and receipt matches after the correction, and
    every invoice whose status changed.  The matching stored for these inputs is kept for items that no replaced
    document names.
    """
    led = _ledger(spark, folder).materialize()
    with new_version(spark, folder, "rescans") as out:
        used = _read_back(spark, rescans.best_rescans(led.log), f"{out}/rescans")
        log, matches = rescans.correct_rescans(led.log, led.matches, used)
        matches = _read_back(spark, matches, f"{out}/matches")
        progress = _read_back(spark, reconcile.all_line_progress(log, matches), f"{out}/line_progress")
        status = _read_back(spark, reconcile.invoice_status(log, progress), f"{out}/invoice_status")
        _items_json(ingest.invoice_headers(log)).drop("items").write.parquet(f"{out}/headers")
        ingest.open_buckets(log).write.parquet(f"{out}/invoice_lines")
        before = led.invoice_status.select("doc_type", "id", F.col("status").alias("status_before"))
        changed = status.join(before, ["doc_type", "id"]).filter(F.col("status") != F.col("status_before"))
        changed.write.parquet(f"{out}/changed_invoices")
        return _read_back(spark, rescans.replaced_documents(led.log, used, led.invoice_status, status), f"{out}/replaced")


# whole ledger -----------------------------------------------------------------------------

def build_tables(led: Ledger) -> dict[str, DataFrame]:
    """The eleven ledger tables as DataFrames."""
    status = led.invoice_status.select("doc_type", "id", "status")
    heads = _items_json(led.headers.drop("status")).join(status, ["doc_type", "id"], "inner")
    tables = {t: heads.filter(F.col("doc_type") == F.lit(t)) for t in policy.INVOICE_TYPES}
    tables.update({t: led.receipt_headers.filter(F.col("doc_type") == F.lit(t))
                   for t in policy.RECEIPT_TYPES})
    for b in (policy.BUCKET_PAYABLE_INVOICE, policy.BUCKET_RECEIVABLE_INVOICE,
              policy.BUCKET_PAYABLE_RECEIPT, policy.BUCKET_RECEIVABLE_RECEIPT):
        tables[b] = led.tracked_lines.filter(F.col("bucket") == F.lit(b))
    tables["entity_master"] = led.scores.withColumnRenamed("entity_id", "id")
    tables["merit_audit_trail"] = led.events
    tables["market_index"] = pricing.market_index(led.log)
    return tables


def persist_ledger(spark: SparkSession, led: Ledger, root: str, version: str, documents: list[str]) -> DataFrame:
    """Write a complete ledger into ``version``, make it current under ``root`` and count its rows.

    ``documents`` lists the folders with the decoded responses it was made from.
    """
    for name, df in build_tables(led).items():
        store.write_table(df, version, name)
    ingest.quarantine(led.log).write.parquet(f"{version}/quarantine")
    store.write_current(spark, root, version, documents)
    return _counts(spark, list(register_views(spark, version).items()), "table_name")


def register_views(spark: SparkSession, version: str) -> dict[str, DataFrame]:
    """Read each table back with its declared schema and register it as a temporary view."""
    tables = {}
    for name in store.LEDGER_TABLES:
        df = store.read_table(spark, version, name)
        df.createOrReplaceTempView(name)
        tables[name] = df
    return tables


def ledger_root(spark: SparkSession, folder: str) -> str:
    """Where ``ledger_build`` leaves the ledger of an input folder."""
    return f"{home(spark, folder)}/ledger"


def ledger_build(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build the whole ledger from all responses and persist it under ``root``, replacing an earlier one.

    Returns the row count of each of its eleven tables, which are also registered as views.
    """
    led = _ledger(spark, folder).materialize(merit=True)
    root = root or ledger_root(spark, folder)
    version = store.new_version(root)
    led.documents.write.parquet(f"{version}/documents")
    return persist_ledger(spark, led, root, version, [f"{version}/documents"])


def ledger_append(spark: SparkSession, root: str, batch: DataFrame,
                  inflation_feed: DataFrame, merit_adjustments: DataFrame) -> DataFrame:
    """Merge later responses into the ledger under ``root``; return row counts per table.

    Only responses whose ``seq`` is new are added, so applying a batch twice changes nothing, and a stored header
    keeps its first version.  New ones must be later than all that the ledger holds; ValueError otherwise.  The new
    version holds new and changed rows only, so what is written follows the batch and not the ledger.  Every
    ``MOST_LAYERS`` appends the tables are written whole again, which keeps reading cheap.
    """
    ship_package(spark)
    pointer = store.read_pointer(spark, root)
    if pointer is None:
        raise ValueError(f"there is no ledger under {root}; build one first")
    version = store.new_version(root)
    known = spark.read.parquet(*pointer["documents"])
    later = ingest.documents(ingest.only_later(batch, known))
    docs = _read_back(spark, ingest.keep_first(later, known), f"{version}/documents")
    tables = {name: store.read_table(spark, pointer["version"], name) for name in store.LEDGER_TABLES}
    earlier = store.layers(spark, pointer["version"])
    store.write_earlier(spark, version, earlier)
    changes = changed_tables(docs, known, tables, inflation.inflation_rate(inflation_feed), merit_adjustments)
    for name, df in changes.items():
        store.write_table(df, version, name)
    ingest.quarantine(docs).write.parquet(f"{version}/quarantine")
    documents = [*pointer["documents"], f"{version}/documents"]
    if len(earlier) >= MOST_LAYERS:
        whole = store.new_version(root)
        for name in store.LEDGER_TABLES:
            store.write_table(store.read_table(spark, version, name), whole, name)
        version = whole
    store.write_current(spark, root, version, documents)
    return _counts(spark, list(register_views(spark, version).items()), "table_name")


def inbox_process(spark: SparkSession, root: str, inbox: str, archive_dir: str, inflation_feed: DataFrame,
                  merit_adjustments: DataFrame, now: datetime.datetime) -> DataFrame:
    """Read every page waiting under ``inbox`` and bring the ledger under ``root`` up to date.

    Read pages become responses after all others, in the order of their file times and paths, with names spelt as
    the ledger knows them.  Files are then moved to a folder of this run under ``archive_dir``, apart by outcome, so
    blank and unreadable ones are kept for a look.  A second run adds nothing: a page whose path is a source in the
    ledger was read before a crash and only has to be moved.

    Returns for each new response what became of it; ``matched_lines`` counts its receipt lines that found an invoice line.
    """
    ship_package(spark)
    pointer = store.read_pointer(spark, root)
    if pointer is None:
        raise ValueError(f"there is no ledger under {root}; build one first")
    known = spark.read.parquet(*pointer["documents"])
    files = store.written(scans.files_under(spark, inbox).filter(scans.accepted(F.col("path"))), "inbox-files")
    pages = store.written(reading.document_extraction(scans.with_content(files, inbox)), "inbox-pages")
    fresh = pages.filter(F.col("outcome") == reading.READ).join(known.select(F.col("source").alias("path")), "path", "left_anti")
    last = known.agg(F.max("seq")).first()[0] or 0
    batch = store.written(reading.recognise_names(fresh, known).orderBy("modified_at", "path").select(
        (F.lit(last + 1) + F.monotonically_increasing_id()).alias("seq"), F.col("path").alias("source"),
        F.lit(now).cast("timestamp_ntz").alias("processed_at"), "payload"), "inbox-responses")
    ledger_append(spark, root, batch, inflation_feed, merit_adjustments)
    archive = f"{archive_dir.rstrip('/')}/run={uuid.uuid4().hex}"
    for outcome in (reading.READ, reading.BLANK, reading.UNREADABLE):
        scans.move_files(pages.filter(F.col("outcome") == outcome), inbox, f"{archive}/{outcome}")
    pointer = store.read_pointer(spark, root)
    added = spark.read.parquet(*pointer["documents"]).join(batch.select("seq"), "seq", "left_semi")
    tables = [store.read_table(spark, pointer["version"], b) for b in (policy.BUCKET_PAYABLE_RECEIPT, policy.BUCKET_RECEIVABLE_RECEIPT)]
    matched = tables[0].union(tables[1]).filter(F.col("seq") > last).groupBy("seq").agg(F.count("*").cast("int").alias("matched_lines"))
    return added.join(matched, "seq", "left").select(
        F.col("source").alias("path"), "id", "doc_type", "entity_name", "stored", "line_count", F.coalesce("matched_lines", F.lit(0)).alias("matched_lines"))


def changed_tables(docs: DataFrame, known: DataFrame, tables: dict[str, DataFrame], rates: DataFrame,
                   adjustments: DataFrame) -> dict[str, DataFrame]:
    """The new and changed rows of the eleven tables after adding ``docs`` to the ``known`` documents."""
    added = append.new_entities(docs, tables["entity_master"]).withColumns({
        "merit": F.lit(policy.START_MERIT).cast("long"), "streak": F.lit(policy.START_STREAK).cast("long")})
    parties = tables["entity_master"].unionByName(added)
    ids = parties.select(F.col("id").alias("entity_id"), F.col("name").alias("entity_name"))
    log = store.written(docs.join(ids, "entity_name", "left"), "batch-log")
    open_lines = store.written(append.open_lines_and_new(log, tables), "batch-open-lines")
    matches = store.written(append.match_batch(log, open_lines), "batch-matches")
    lines = store.written(append.changed_lines(log, open_lines, matches), "batch-lines")
    heads, receipts, settled = _items_json(ingest.invoice_headers(log)), reconcile.receipt_headers(matches), reconcile.receipt_bucket_lines(matches)
    changes = {t: append.changed_invoices(heads, lines, tables, t) for t in policy.INVOICE_TYPES}
    changes |= {t: receipts.filter(F.col("doc_type") == t) for t in policy.RECEIPT_TYPES}
    changes |= {bucket: lines.filter(F.col("side") == side) for bucket, side in append.SIDES.items()}
    changes |= {b: settled.filter(F.col("bucket") == b) for b in (policy.BUCKET_PAYABLE_RECEIPT, policy.BUCKET_RECEIVABLE_RECEIPT)}
    streaks = store.written(append.batch_streaks(log, tables["entity_master"]), "batch-streaks")
    fairness = append.batch_fairness(log, known, rates)
    events = store.written(append.new_events(log, streaks, fairness, adjustments, parties, tables["merit_audit_trail"]), "batch-events")
    return changes | {
        "merit_audit_trail": events, "entity_master": append.changed_parties(parties, events, streaks),
        "market_index": append.changed_prices(log, tables[policy.BUCKET_PAYABLE_INVOICE], tables[policy.INVOICE_RECEIVED])}


def ledger_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the tables ``ledger_build`` left for an input folder agree with one another.

    The stored tables are read as they are; a missing or unreadable one raises.  Rows that break a rule are
    written beside the other results of the folder, and the ledger stays unchanged.
    """
    root = ledger_root(spark, folder)
    version = store.read_current(spark, root)
    if version is None:
        raise ValueError(f"there is no ledger under {root}; build one first")
    tables = {name: store.read_table(spark, version, name) for name in store.LEDGER_TABLES}
    rows = store.written(check.checked_rows(tables), "checked-rows")
    with new_version(spark, folder, "check") as out:
        rows.filter("failed").drop("failed").write.partitionBy("check").parquet(f"{out}/failed")
    return check.check_counts(rows)


# dashboard --------------------------------------------------------------------------------

def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute and persist the ten dashboard reports; return rows written per report."""
    led = _ledger(spark, folder).materialize(merit=True)
    with new_version(spark, folder, "dashboard") as out:
        written = [(name, _read_back(spark, df, f"{out}/{name}")) for name, df in led.dashboard().items()]
    return _counts(spark, written, "report")


def ledger_write(spark: SparkSession, folder: str) -> DataFrame:
    """Reset and persist the eleven ledger tables; return row counts.

    Each table is written with its declared schema and defaults, read back with
    that schema and registered as a view.
    """
    return ledger_build(spark, folder)
