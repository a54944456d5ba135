"""The ledger kept current from a stream of extractor responses.

Responses arrive in ``seq`` order, split into micro-batches in any way, with
re-delivered copies.  Each micro-batch is processed with the batch operators
inside ``foreachBatch`` and state is carried in versioned tables (see
:mod:`tallyframe.streaming.state`):

* ``progress``: the highest ``seq`` applied; rows at or below it are copies.
* ``documents`` and ``log`` (outputs): decoded responses, before and after comparing them with earlier batches.
* ``keys`` and ``registry`` (outputs): stored document keys and entity ids.
* ``lines`` (output): item lines of stored documents, which ``matching_state`` reads.
* ``last_price``: last price per (vendor, item) on received invoices.

Merit (``merit_state``) and open lines (``matching_state``) live in keyed state instead.

No event-time watermark is used: order is arrival order, and a back-dated
document must not be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions import policy
from tallyframe.operators import ingest, merit, pricing
from tallyframe.sources.payloads import EXTRACTIONS_SCHEMA
from tallyframe.streaming import state as S
from tallyframe.streaming.matching_state import item_lines

PROGRESS = T.StructType([T.StructField("hwm", T.LongType())])
KEYS = T.StructType([T.StructField("doc_type", T.StringType()), T.StructField("doc_id", T.StringType())])
REGISTRY = T.StructType([T.StructField("entity_name", T.StringType()),
                         T.StructField("entity_id", T.LongType()),
                         T.StructField("first_seen_at", T.TimestampNTZType())])
LAST_PRICE = T.StructType([T.StructField("vendor_name", T.StringType()),
                           T.StructField("item_name", T.StringType()),
                           T.StructField("price", T.DecimalType(18, 4)),
                           T.StructField("seq", T.LongType()), T.StructField("line_no", T.IntegerType())])


class LedgerStream:
    """Micro-batch processor for the extraction stream; state and outputs live under ``root``."""

    PARTS = ("prices",)

    def __init__(self, spark: SparkSession, root: str, rates: DataFrame | None = None,
                 parts: tuple[str, ...] = PARTS):
        """``parts`` selects what is kept current besides ingest (prices need ``rates``)."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.rates = rates
        self.parts = set(parts)

    # entry point for foreachBatch
    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark, root, n = self.spark, self.root, batch_id
        hwm_df = S.read_state(spark, root, "progress", PROGRESS, n)
        hwm = hwm_df.agg(F.max("hwm")).collect()[0][0]
        if hwm is not None:
            batch = batch.filter(F.col("seq") > F.lit(hwm))
        # Decoding also drops copies within the batch.  Its rows are written first: planning each table below would
        # otherwise go through all decoding steps again, which takes longer than a small micro-batch itself.
        docs = S.written_output(ingest.documents(batch), root, "documents", n)
        log = self._ingest(docs, n)
        if "prices" in self.parts and self.rates is not None:
            self._prices(log, n)
        S.write_state(docs.agg(F.greatest(F.max("seq"), F.lit(hwm).cast("long")).alias("hwm")), root, "progress", n)

    # ingest ------------------------------------------------------------------------------
    def _ingest(self, docs: DataFrame, n: int) -> DataFrame:
        spark, root = self.spark, self.root
        log = ingest.with_entity_ids(docs)
        seen = S.read_output(spark, root, "keys", KEYS, before=n).select(
            "doc_type", "doc_id", F.lit(True).alias("_seen"))
        known = S.read_output(spark, root, "registry", REGISTRY, before=n).select(
            "entity_name", F.col("entity_id").alias("_known_id"))
        log = (log.join(seen, ["doc_type", "doc_id"], "left").join(known, "entity_name", "left")
               .withColumn("stored", F.col("stored") & F.col("_seen").isNull())
               .withColumn("line_count", F.when(F.col("stored"), F.col("line_count")).otherwise(F.lit(0)))
               .withColumn("entity_id", F.coalesce(F.col("_known_id"), F.col("entity_id")))
               .drop("_seen", "_known_id"))
        log = S.written_output(log, root, "log", n)
        S.write_output(ingest.document_ingest(log), root, "ingest", n)
        S.write_output(ingest.quarantine(log), root, "quarantine", n)
        heads = ingest.invoice_headers(log)
        S.write_output(heads, root, "headers", n)
        S.write_output(ingest.open_buckets(log), root, "invoice_lines", n)
        S.write_output(log.filter("stored").select("doc_type", "doc_id"), root, "keys", n)
        S.write_once(item_lines(log), root, "lines", n)
        parsed = log.filter(F.col("outcome") == F.lit(policy.PARSED))
        new_names = parsed.groupBy("entity_name").agg(
            F.min_by(F.struct("entity_id", "processed_at"), "seq").alias("_f")).select(
            "entity_name", F.col("_f.entity_id").alias("entity_id"),
            F.col("_f.processed_at").alias("first_seen_at"))
        prior = S.read_output(spark, root, "registry", REGISTRY, before=n).select("entity_name")
        S.write_output(new_names.join(prior, "entity_name", "left_anti"), root, "registry", n)
        return log

    # prices ------------------------------------------------------------------------------
    def _prices(self, log: DataFrame, n: int) -> None:
        spark, root = self.spark, self.root
        prev = S.read_state(spark, root, "last_price", LAST_PRICE, n)
        lines = pricing.received_price_lines(log)
        keys = ["vendor_name", "item_name"]
        w = Window.partitionBy(*keys).orderBy("seq", "line_no")
        b = (lines.withColumn("_rn", F.row_number().over(w))
             .withColumn("_prev", F.lag("price").over(w))
             .join(prev.select(*keys, F.col("price").alias("_carry"), F.lit(True).alias("_has")),
                   keys, "left"))
        b = b.filter((F.col("_rn") > 1) | F.col("_has").isNotNull()).withColumn(
            "last_price", F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_prev")))
        fair = pricing.judge(b.drop("_rn", "_prev", "_carry", "_has"), self.rates)
        S.write_output(fair, root, "price_fairness", n)
        S.write_output(merit.price_events(pricing.price_penalty(fair)), root, "price_events", n)
        last = lines.groupBy(*keys).agg(F.max_by(F.struct("price", "seq", "line_no"),
                                                 F.struct("seq", "line_no")).alias("_l")).select(
            *keys, "_l.price", "_l.seq", "_l.line_no")
        S.write_state(prev.join(last.select(*keys), keys, "left_anti").unionByName(last),
                      root, "last_price", n)


def start(spark: SparkSession, input_dir: str, root: str, checkpoint: str,
          rates: DataFrame | None = None, archive_dir: str | None = None,
          files_per_batch: int = 1, available_now: bool = True,
          parts: tuple[str, ...] = LedgerStream.PARTS):
    """Start the extraction stream over Parquet files arriving in ``input_dir``."""
    reader = (spark.readStream.schema(EXTRACTIONS_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch))
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    proc = LedgerStream(spark, root, rates, parts)
    writer = (reader.parquet(input_dir).writeStream.foreachBatch(proc.process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    with S.stream_settings(spark):
        return writer.start()


# results -----------------------------------------------------------------------------------

def ingest_result(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("outcome", T.StringType()),
        T.StructField("doc_type", T.StringType()), T.StructField("doc_id", T.StringType()),
        T.StructField("entity_name", T.StringType()), T.StructField("entity_id", T.LongType()),
        T.StructField("is_error", T.BooleanType()), T.StructField("stored", T.BooleanType()),
        T.StructField("line_count", T.IntegerType())])
    return S.read_output(spark, root, "ingest", schema).drop("batch_id")


def price_result(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("line_no", T.IntegerType()),
        T.StructField("vendor_name", T.StringType()), T.StructField("item_name", T.StringType()),
        T.StructField("last_price", T.DecimalType(18, 4)), T.StructField("new_price", T.DecimalType(18, 4)),
        T.StructField("inflation", T.DecimalType(18, 4)), T.StructField("pct", T.DoubleType()),
        T.StructField("is_fair", T.BooleanType()), T.StructField("reason", T.StringType())])
    return S.read_output(spark, root, "price_fairness", schema).drop("batch_id")
