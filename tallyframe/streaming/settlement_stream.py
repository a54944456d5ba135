"""Targeted payments applied to dues as they stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.operators import settlement
from tallyframe.streaming import state as S

PAYMENTS_SCHEMA = T.StructType([
    T.StructField("payment_id", T.LongType()), T.StructField("inv_id", T.StringType()),
    T.StructField("item_name", T.StringType()), T.StructField("qty_received", T.DecimalType(18, 4)),
    T.StructField("paid_at", T.TimestampNTZType())])
PAID = T.StructType([T.StructField("inv_id", T.StringType()), T.StructField("item", T.StringType()),
                     T.StructField("received", T.DecimalType(38, 4)),
                     T.StructField("last_payment_id", T.LongType())])
DEC38 = "decimal(38,4)"


class SettlementStream:
    """Per micro-batch: add the batch's payments to the paid quantity per due key.

    State ``paid`` holds the received quantity per key; a batch reads version
    ``n - 1`` and writes version ``n``, so a replayed batch is applied once.
    Only keys that exist in the dues table are kept.
    """

    def __init__(self, spark: SparkSession, root: str, dues: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.dues = settlement.due_totals(dues)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        prev = S.read_state(self.spark, self.root, "paid", PAID, batch_id)
        add = settlement.payment_totals(batch.dropDuplicates(["payment_id"])).withColumnRenamed("_received", "_add")
        keys = self.dues.select("inv_id", "item")
        add = add.join(keys, ["inv_id", "item"], "left_semi")
        new = prev.join(add, ["inv_id", "item"], "full_outer").select(
            "inv_id", "item",
            (F.coalesce(F.col("received"), F.lit(0)) + F.coalesce(F.col("_add"), F.lit(0))).cast(DEC38).alias("received"),
            F.lit(None).cast("bigint").alias("last_payment_id"))
        S.write_state(new, self.root, "paid", batch_id)
        touched = self._apply(new.join(add.select("inv_id", "item"), ["inv_id", "item"], "left_semi"))
        S.write_output(touched, self.root, "updated_dues", batch_id)

    def _apply(self, paid: DataFrame) -> DataFrame:
        j = self.dues.join(paid, ["inv_id", "item"], "inner")
        after = (F.coalesce(F.col("qty_paid"), F.lit(0)) + F.col("received")).cast(DEC38)
        return j.select("inv_id", "item", "qty_due", "qty_paid", after.alias("qty_paid_after")) \
            .withColumn("settled", F.when(F.col("qty_due").isNotNull(),
                                          F.col("qty_paid_after") >= F.col("qty_due")))

    def result(self) -> DataFrame:
        """Every due with the payments applied so far."""
        paid = S.read_state(self.spark, self.root, "paid", PAID, 1 << 62)
        j = self.dues.join(paid, ["inv_id", "item"], "left")
        after = (F.coalesce(F.col("qty_paid"), F.lit(0)) + F.coalesce(F.col("received"), F.lit(0))).cast(DEC38)
        return j.select("inv_id", "item", "qty_due", "qty_paid", after.alias("qty_paid_after")) \
            .withColumn("settled", F.when(F.col("qty_due").isNotNull(),
                                          F.col("qty_paid_after") >= F.col("qty_due")))


def start(spark: SparkSession, input_dir: str, root: str, checkpoint: str, dues: DataFrame,
          files_per_batch: int = 1, available_now: bool = True):
    proc = SettlementStream(spark, root, dues)
    writer = (spark.readStream.schema(PAYMENTS_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(input_dir).writeStream.foreachBatch(proc.process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), proc
