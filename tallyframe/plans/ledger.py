"""The ledger as lazily built DataFrames over the raw inputs.

Every table is derived from the immutable log of extractor responses (ordered
by ``seq``), the inflation feed and manual merit adjustments.  Each property is
a lazy DataFrame; a job that uses many of them calls :meth:`Ledger.materialize`
so the shared log and the match results are computed once and their lineage
is cut at a reliable checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions import policy
from tallyframe.operators import ingest, merit, pricing, reconcile, reports
from tallyframe.sources import inflation
from tallyframe.session import checkpoint_root
from tallyframe.sources.payloads import read_extractions

ADJUSTMENT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("entity_name", T.StringType()),
    T.StructField("change", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("processed_at", T.TimestampNTZType()),
])


#: Counts changes to the columns or meaning of the shared tables.
LAYOUT = 2


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


class Ledger:
    def __init__(self, spark: SparkSession, extractions: DataFrame | None,
                 inflation_feed: DataFrame | None = None,
                 merit_adjustments: DataFrame | None = None,
                 bucket_width: int | None = None,
                 documents: DataFrame | None = None):
        """``documents``, the decoded responses in a written table, may stand in for ``extractions``."""
        self.spark = spark
        self.extractions = extractions
        self.inflation_feed = inflation_feed if inflation_feed is not None else \
            spark.createDataFrame([], inflation.FEED_SCHEMA)
        self.merit_adjustments = merit_adjustments if merit_adjustments is not None else \
            spark.createDataFrame([], ADJUSTMENT_SCHEMA)
        self.bucket_width = bucket_width
        if documents is not None:
            self.documents = documents
        self.fingerprint: str | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kw) -> "Ledger":
        """Read the three inputs from ``<folder>/<table>.parquet``.

        The ledger is fingerprinted by its input tables (see ``_fingerprint``) and
        parameters, so the shared tables it writes are reused by later jobs over the
        same, unchanged inputs.
        """
        paths = [table_path(folder, t) for t in ("extractions", "inflation_feed", "merit_adjustments")]
        led = cls(spark,
                  read_extractions(spark, paths[0]),
                  inflation.read_feed(spark, paths[1]),
                  spark.read.schema(ADJUSTMENT_SCHEMA).parquet(paths[2]),
                  **kw)
        led.fingerprint = _fingerprint(spark, paths, repr(sorted(kw.items())))
        return led

    def materialize(self, merit: bool = False) -> "Ledger":
        """Compute the shared tables now: the log and match results, and with
        ``merit`` also the error streaks, price judgements and merit events."""
        _ = self.log, self.matches
        if merit:
            _ = self.streaks, self.fairness, self.events
        return self

    def _checkpoint(self, make: Callable[[], DataFrame], name: str) -> DataFrame:
        """Write what ``make`` returns as a Parquet table in ``spark.checkpoint.dir`` and read it back.

        The document log and the match results feed most reports.  Writing them
        once cuts the lineage (a lost executor re-reads the table instead of
        re-decoding raw responses), keeps the decoding expressions out of
        pushed-down filters, and lets every later scan prune columns and push
        filters such as ``stored`` or ``doc_type`` into the Parquet reader.
        """
        root = checkpoint_root(self.spark).rstrip("/")
        if self.fingerprint is None:
            path = f"{root}/tables/{name}-{uuid.uuid4().hex}"
            make().write.parquet(path)
            return self.spark.read.parquet(path)
        path = f"{root}/tables/{name}-{self.fingerprint}"
        if not _exists(self.spark, f"{path}/_SUCCESS"):
            staging = f"{root}/tables/_staging-{name}-{uuid.uuid4().hex}"
            make().write.parquet(staging)
            _publish(self.spark, staging, path)
        return self.spark.read.parquet(path)

    # ingest
    @cached_property
    def documents(self) -> DataFrame:
        return self._checkpoint(lambda: ingest.documents(self.extractions), "documents")

    @cached_property
    def log(self) -> DataFrame:
        return self._checkpoint(lambda: ingest.with_entity_ids(self.documents), "document_log")

    @cached_property
    def headers(self) -> DataFrame:
        return ingest.invoice_headers(self.log)

    @cached_property
    def open_lines(self) -> DataFrame:
        return ingest.open_buckets(self.log)

    # reconciliation
    @cached_property
    def matches(self) -> DataFrame:
        return self._checkpoint(lambda: reconcile.reconcile_both(self.log), "matches")

    @cached_property
    def progress(self) -> DataFrame:
        return reconcile.bucket_progress(self.log, self.matches)

    @cached_property
    def progress_all(self) -> DataFrame:
        return reconcile.all_line_progress(self.log, self.matches)

    @cached_property
    def receipt_lines(self) -> DataFrame:
        return reconcile.receipt_bucket_lines(self.matches)

    @cached_property
    def receipt_headers(self) -> DataFrame:
        return reconcile.receipt_headers(self.matches)

    @cached_property
    def invoice_status(self) -> DataFrame:
        return reconcile.invoice_status(self.log, self.progress_all)

    def side(self, side: str) -> DataFrame:
        return reconcile.side_matches(self.matches, side)

    # merit
    @cached_property
    def registry(self) -> DataFrame:
        return merit.entity_registry(self.log)

    @cached_property
    def streaks(self) -> DataFrame:
        return self._checkpoint(lambda: merit.error_streak(self.log, self.bucket_width), "error_streak")

    @cached_property
    def rates(self) -> DataFrame:
        return inflation.inflation_rate(self.inflation_feed)

    @cached_property
    def fairness(self) -> DataFrame:
        return self._checkpoint(lambda: pricing.price_fairness(self.log, self.rates, self.bucket_width),
                                "price_fairness")

    @cached_property
    def penalties(self) -> DataFrame:
        return pricing.price_penalty(self.fairness)

    @cached_property
    def events(self) -> DataFrame:
        return self._checkpoint(lambda: merit.merit_events(self.log, self.streaks, self.penalties,
                                                   self.merit_adjustments, self.registry),
                                "merit_events")

    @cached_property
    def scores(self) -> DataFrame:
        return merit.merit_update(self.registry, self.events, self.streaks)

    # reports
    @cached_property
    def exposure_lines(self) -> DataFrame:
        return reports.debt_exposure_lines(self.progress)

    @cached_property
    def exposure_share(self) -> DataFrame:
        return reports.debt_exposure_share(self.exposure_lines)

    def invoice_listing(self, doc_type: str) -> DataFrame:
        return reports.invoice_listing(self.headers, self.invoice_status, doc_type)

    def receipt_listing(self, doc_type: str) -> DataFrame:
        return reports.receipt_listing(self.receipt_headers, doc_type)

    @cached_property
    def bucket_tracker(self) -> DataFrame:
        return reports.bucket_tracker(self.progress_all, self.receipt_lines)

    @cached_property
    def tracked_lines(self) -> DataFrame:
        return reports.tracked_lines(self.progress_all, self.receipt_lines)

    @cached_property
    def item_fulfillment(self) -> DataFrame:
        return reports.item_fulfillment(self.progress)

    @cached_property
    def merit_trend(self) -> DataFrame:
        return merit.merit_trend(self.events, self.registry)

    @cached_property
    def audit_trail(self) -> DataFrame:
        return merit.merit_audit_trail(self.events, self.registry)

    def invoice_docs(self) -> DataFrame:
        return self.log.filter(F.col("stored") & F.col("doc_type").isin(*policy.INVOICE_TYPES))

    def dashboard(self) -> dict[str, DataFrame]:
        """The ten dashboard reports by name."""
        return {
            "invoices_received": self.invoice_listing(policy.INVOICE_RECEIVED),
            "invoices_sent": self.invoice_listing(policy.INVOICE_SENT),
            "receipts_received": self.receipt_listing(policy.RECEIPT_RECEIVED),
            "receipts_sent": self.receipt_listing(policy.RECEIPT_SENT),
            "bucket_tracker": self.bucket_tracker,
            "merit_update": self.scores,
            "merit_audit_trail": self.audit_trail,
            "item_fulfillment": self.item_fulfillment,
            "debt_exposure_share": self.exposure_share,
            "merit_trend": self.merit_trend,
        }


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def _publish(spark: SparkSession, staging: str, final: str) -> None:
    """Move a completely written table into place; if another job won the race, keep theirs."""
    src, fs = _fs(spark, staging)
    dst, _ = _fs(spark, final)
    if not fs.exists(dst):
        fs.rename(src, dst)


def _fingerprint(spark: SparkSession, paths: list[str], params: str) -> str:
    """Hash of path, size and modification time of every input file, plus parameters.

    Spark lists the files and adds up their hashes without reading them, in one job for all tables.
    """
    import hashlib

    h = hashlib.sha256(f"{LAYOUT}:{params}:{paths}".encode())
    there = [path for path in paths if _exists(spark, path)]
    if there:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(there)
        one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        h.update(repr(files.agg(F.count("*"), F.sum(one)).first()).encode())
    return h.hexdigest()[:32]
