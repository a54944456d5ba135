"""One function per published query: ``(spark, folder) -> DataFrame``.

``folder`` holds the input tables as ``<name>.parquet``.  Each function builds
the lazy plan for its result; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import policy
from tallyframe.operators import balances, ingest, merit, orphans, pricing, reading, reconcile, reports, settlement, typos
from tallyframe.plans.ledger import Ledger, table_path
from tallyframe.sources import inflation, payloads
from tallyframe.session import ship_package
from tallyframe.sources.scans import read_scan_listing, scan_extraction_gaps as _gaps

DEC38 = "decimal(38,4)"


def _ledger(spark: SparkSession, folder: str) -> Ledger:
    ship_package(spark)
    return Ledger.from_folder(spark, folder)


def _extractions(spark, folder):
    ship_package(spark)
    return payloads.read_extractions(spark, table_path(folder, "extractions"))


# ingest -----------------------------------------------------------------------------------

def payload_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded extractor responses labelled parsed, empty or malformed."""
    return payloads.payload_parse(_extractions(spark, folder))


def document_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Scanned pages of accepted file types read as payloads, or marked blank or unreadable."""
    return reading.document_extraction(read_scan_listing(spark, table_path(folder, "page_scans")))


def document_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Classified, routed and deduplicated document records."""
    return ingest.document_ingest(_ledger(spark, folder).log)


def invoice_headers(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).headers


def open_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).open_lines


def entity_registry(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).registry


def inflation_rate(spark: SparkSession, folder: str) -> DataFrame:
    return inflation.inflation_rate(inflation.read_feed(spark, table_path(folder, "inflation_feed")))


def market_index(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.market_index(_ledger(spark, folder).log)


def market_index_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.market_index_monthly(_ledger(spark, folder).log)


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.duplicate_documents(_ledger(spark, folder).log)


def header_total_check(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.header_total_check(_ledger(spark, folder).headers)


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.quarantine_summary(_ledger(spark, folder).log)


def daily_intake(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.daily_intake(_ledger(spark, folder).log)


def late_documents(spark: SparkSession, folder: str, max_days: int = 90) -> DataFrame:
    led = _ledger(spark, folder)
    h = led.headers.join(led.log.select("seq", "processed_at"), "seq", "inner")
    return reports.late_documents(h, max_days)


def audit_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return reports.audit_sample(_ledger(spark, folder).headers, fraction, seed)


def scan_extraction_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return _gaps(read_scan_listing(spark, table_path(folder, "scan_files")),
                 _extractions(spark, folder))


# reconciliation ---------------------------------------------------------------------------

def fifo_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).side(policy.SIDE_RECEIVABLE)


def payables_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).side(policy.SIDE_PAYABLE)


def bucket_progress(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).progress


def orphan_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.orphan_receipts(_ledger(spark, folder).matches)


def receipt_headers(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).receipt_headers


def receipt_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).receipt_lines


def oldest_open_line(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.oldest_open_line(_ledger(spark, folder).progress)


def receipt_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.receipt_coverage(_ledger(spark, folder).matches)


def payment_lag(spark: SparkSession, folder: str) -> DataFrame:
    led = _ledger(spark, folder)
    return reports.payment_lag(led.matches, led.invoice_docs())


def item_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    led = _ledger(spark, folder)
    return reports.item_name_variants(led.open_lines, led.matches)


def orphan_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Why each orphan receipt line found no invoice line, and the open line it probably belongs to."""
    led = _ledger(spark, folder)
    return orphans.orphan_causes(reconcile.orphan_receipts(led.matches), led.progress_all)


def receivables_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    """Per client and month: owed to us at the start, newly invoiced, settled by receipts, and owed at the end."""
    led = _ledger(spark, folder)
    return balances.receivables_rollforward(balances.balance_changes(reconcile.invoice_lines_in(led.log), led.matches))


def name_typos(spark: SparkSession, folder: str) -> DataFrame:
    """Counterparty and item names that differ by one or two misread characters."""
    return typos.name_typos(_ledger(spark, folder).log)


# settlement -------------------------------------------------------------------------------

def _dues(spark, folder):
    return spark.read.parquet(table_path(folder, "due_items"))


def _payments(spark, folder):
    return spark.read.parquet(table_path(folder, "settlements"))


def targeted_settlement(spark: SparkSession, folder: str) -> DataFrame:
    return settlement.targeted_settlement(_dues(spark, folder), _payments(spark, folder))


def unmatched_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments whose (inv_id, item_name) names no due: they change nothing and are reported."""
    return settlement.unmatched_payments(_dues(spark, folder), _payments(spark, folder))


def invoice_settlement_status(spark: SparkSession, folder: str) -> DataFrame:
    return settlement.invoice_settlement_status(
        settlement.targeted_settlement(_dues(spark, folder), _payments(spark, folder)))


# merit ------------------------------------------------------------------------------------

def error_streak(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).streaks.select("seq", "entity_id", "entity_name", "is_error", "streak")


def streak_penalty(spark: SparkSession, folder: str) -> DataFrame:
    return merit.streak_penalty(_ledger(spark, folder).streaks)


def price_fairness(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).fairness.select(*pricing.FAIRNESS_COLUMNS)


def price_penalty(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).penalties


def vendor_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.vendor_price_summary(_ledger(spark, folder).fairness)


def merit_events(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).events.orderBy("seq", "step", "line_no")


def merit_update(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).scores


def merit_trend(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).merit_trend


def merit_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).audit_trail


def entity_error_profile(spark: SparkSession, folder: str) -> DataFrame:
    return merit.entity_error_profile(_ledger(spark, folder).streaks)


def merit_balance_asof(spark: SparkSession, folder: str,
                       as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    led = _ledger(spark, folder)
    return merit.merit_balance_asof(led.registry, led.events, as_of)


def monthly_merit_change(spark: SparkSession, folder: str) -> DataFrame:
    return merit.monthly_merit_change(_ledger(spark, folder).events)


def merit_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return merit.merit_leaderboard(_ledger(spark, folder).scores)


def entity_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    led = _ledger(spark, folder)
    return reports.entity_name_variants(led.registry, led.log)


# reports ----------------------------------------------------------------------------------

def invoices_received(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).invoice_listing(policy.INVOICE_RECEIVED)


def invoices_sent(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).invoice_listing(policy.INVOICE_SENT)


def receipts_received(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).receipt_listing(policy.RECEIPT_RECEIVED)


def receipts_sent(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).receipt_listing(policy.RECEIPT_SENT)


def bucket_tracker(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).bucket_tracker


def item_fulfillment(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).item_fulfillment


def debt_exposure_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).exposure_lines


def debt_exposure_share(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder).exposure_share


def top_exposure_items(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_exposure_items(_ledger(spark, folder).exposure_share)


def payables_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payables_exposure(_ledger(spark, folder).progress_all)


def counterparty_exposure(spark: SparkSession, folder: str) -> DataFrame:
    led = _ledger(spark, folder)
    return reports.counterparty_exposure(led.progress_all, led.scores)


def open_invoice_age(spark: SparkSession, folder: str,
                     as_of: datetime.date | str = "2026-01-01") -> DataFrame:
    led = _ledger(spark, folder)
    return reports.open_invoice_age(led.invoice_listing(policy.INVOICE_SENT), led.exposure_lines, as_of)


def counterparty_activity(spark: SparkSession, folder: str) -> DataFrame:
    led = _ledger(spark, folder)
    return reports.counterparty_activity(led.headers, led.matches)


def approx_distinct_items(spark: SparkSession, folder: str) -> DataFrame:
    led = _ledger(spark, folder)
    return reports.approx_distinct_items(led.open_lines, led.log)


def exposure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.exposure_quantiles(_ledger(spark, folder).exposure_lines)


def heavy_items(spark: SparkSession, folder: str) -> DataFrame:
    return reports.heavy_items(_ledger(spark, folder).open_lines)


# building blocks of the ingest and merit branches ------------------------------------------

def ingest_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct response: whether it parsed, was empty or was malformed."""
    return _ledger(spark, folder).log.select("seq", "source", "processed_at", "outcome")


def document_route(spark: SparkSession, folder: str) -> DataFrame:
    """Per parsed response: the header table its type routes to and, for invoices, the line bucket."""
    log = _ledger(spark, folder).log.filter(F.col("outcome") == F.lit(policy.PARSED))
    bucket = (F.when(F.col("doc_type") == F.lit(policy.INVOICE_RECEIVED), F.lit(policy.BUCKET_PAYABLE_INVOICE))
              .when(F.col("doc_type") == F.lit(policy.INVOICE_SENT), F.lit(policy.BUCKET_RECEIVABLE_INVOICE)))
    return log.select("seq", "type", "doc_type", bucket.alias("bucket"), "stored")


def entity_name(spark: SparkSession, folder: str) -> DataFrame:
    """Per parsed response: the counterparty name chosen from vendor and client names."""
    log = _ledger(spark, folder).log.filter(F.col("outcome") == F.lit(policy.PARSED))
    return log.select("seq", "vendor_name", "client_name", "entity_name")


def confidence_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Per parsed response: its confidence and whether it counts as an administrative error."""
    log = _ledger(spark, folder).log.filter(F.col("outcome") == F.lit(policy.PARSED))
    return log.select("seq", "confidence_score", "is_error")


def document_reward(spark: SparkSession, folder: str) -> DataFrame:
    """The +1 merit event earned by every parsed response."""
    return merit.reward_events(_ledger(spark, folder).log)


def entity_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each parsed response with the id of its counterparty (exact name match)."""
    led = _ledger(spark, folder)
    docs = led.log.filter(F.col("outcome") == F.lit(policy.PARSED)).select(
        "seq", "doc_type", "doc_id", "entity_name")
    ids = led.registry.select(F.col("name").alias("entity_name"), F.col("id").alias("entity_id"))
    return docs.join(ids, "entity_name", "inner").select("seq", "doc_type", "doc_id", "entity_name", "entity_id")


def merit_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's score table: name, merit and current streak."""
    return _ledger(spark, folder).scores.select("name", "merit", "streak")


def merit_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity: 100 plus the sum of its merit changes, with no floor or cap."""
    return _ledger(spark, folder).scores.select("entity_id", "name", "merit")


def invoice_status(spark: SparkSession, folder: str) -> DataFrame:
    """Roll-up status of every stored invoice after matching."""
    return _ledger(spark, folder).invoice_status


def counterparty_name_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merit per counterparty, over all spellings of its name."""
    return reports.counterparty_name_merge(_ledger(spark, folder).scores)


def stale_open_lines(spark: SparkSession, folder: str, as_of: datetime.date = datetime.date(2026, 1, 1),
                     days: int = 90) -> DataFrame:
    """Money owed to us for longer than ``days`` days, line by line, for collection follow-up."""
    led = _ledger(spark, folder)
    return reports.stale_open_lines(led.exposure_lines, led.log, as_of, days)


def double_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices that bill the same party for the same goods twice."""
    return reports.double_billing(_ledger(spark, folder).log)
